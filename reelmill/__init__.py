"""Reelmill: batch and streaming analytics of movie reviews on PySpark."""

__version__ = "0.1.0"
