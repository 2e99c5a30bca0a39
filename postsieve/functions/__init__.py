"""Column expressions for text, timestamps and JSON in both batch and streaming DataFrames."""
