"""Structured Streaming versions of the moderation jobs."""
