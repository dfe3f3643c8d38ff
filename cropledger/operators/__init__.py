"""Reusable DataFrame transformations shared by the importer, reports and analyses."""
