"""Column expressions: JSON field access, lenient dates and text formatting."""
