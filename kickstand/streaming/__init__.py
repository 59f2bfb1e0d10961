"""Structured Streaming jobs that keep tables up to date, applying each batch exactly once."""
