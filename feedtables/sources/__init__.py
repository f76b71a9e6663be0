"""Readers of line-delimited text into line tables."""
