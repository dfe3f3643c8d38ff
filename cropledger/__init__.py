"""Import farms' daily workbooks and report on harvest, stock and sales with PySpark."""

__version__ = "0.1.0"
