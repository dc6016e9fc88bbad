"""Prepare a text corpus for language-model training: archive, scan, filter, deduplicate, shuffle and pack it.

Each operator takes a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise, it preserves
all rows and columns, and an output column replaces any input column of the same name.
"""
