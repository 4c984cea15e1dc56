"""Column expressions for parsing and standardizing scalar values."""
