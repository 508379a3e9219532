"""Column expressions: time, geography, text, keys and JSON."""
