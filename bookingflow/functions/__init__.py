"""Column expressions: number parsing, month handling, header names and text repair."""
