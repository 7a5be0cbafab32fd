"""Spark SQL expression builders for cell values, dates, JSON strings and file names."""
