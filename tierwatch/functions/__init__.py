"""Column expressions: exact arithmetic, business labels, text and date helpers."""
