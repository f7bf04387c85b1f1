"""Column expressions for parsing, cleaning and formatting values."""
