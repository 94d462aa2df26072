"""Column expressions for text, numbers, times and hashes."""
