"""Data sources and sinks: topics, tables and landing files."""
