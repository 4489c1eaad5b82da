"""Turn uploaded order files into clean, curated and summarized sales tables on Spark."""

__version__ = "0.2.0"
