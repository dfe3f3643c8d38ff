"""Data sources and sinks: landing folders, workbooks, the store and databases."""
