"""Structured Streaming jobs over arriving observation files and workbook files."""
