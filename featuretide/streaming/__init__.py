"""Restartable Structured Streaming jobs that can process a backlog or run continuously."""
