"""Column expressions: typed parsing, calendar parts and statistics."""
