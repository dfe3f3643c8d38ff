"""Named queries. Each takes a session and a folder of Parquet tables and returns a DataFrame.

Queries that write data use a new store in the shared scratch directory and read their result back
from it; the input folder is never modified.
"""
