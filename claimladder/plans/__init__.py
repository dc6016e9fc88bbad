"""Predefined analyses of a book of business. Each takes a SparkSession and a data location and returns a DataFrame."""
