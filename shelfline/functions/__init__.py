"""Column expressions: dates, row metrics and text rendering."""
