"""Column expressions: parsing, code normalisation, encoding and formatting."""
