"""Column expressions: JSON fields, exact money, text and calendar helpers."""
