"""Column expressions for edge parsing, output formatting, hashing and timestamps."""
