"""Column expressions for text, URLs, markup and JSON values."""
