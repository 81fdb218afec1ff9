"""Stream and audit windowed machine-learning features from interaction logs with Spark."""

__version__ = "0.2.0"
