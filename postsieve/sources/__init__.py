"""Data sources and sinks: landed files, topics, tables and SQL databases."""
