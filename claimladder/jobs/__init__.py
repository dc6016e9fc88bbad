"""Restartable batch jobs that store tables.

Each entry point takes a session, the book's location and the `target` folder of a warehouse. Without a
target, the job gets a new warehouse in the cluster's shared folder.
"""
