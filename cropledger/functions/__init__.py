"""Column expressions for stamps, quantities, file names and report parameters."""
