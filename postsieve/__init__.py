"""Batch and streaming hate-speech moderation of social-media posts on Spark."""

__version__ = "0.1.0"
