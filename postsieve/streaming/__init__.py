"""Structured Streaming jobs for the moderation services and their related live tables."""
