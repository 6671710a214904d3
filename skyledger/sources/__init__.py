"""Data sources and sinks: topics, tables and the weather provider."""
