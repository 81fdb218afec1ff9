"""Data sources and sinks: logs, topics and stored tables."""
