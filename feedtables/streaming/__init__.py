"""Structured Streaming versions of the feed jobs: one micro-batch per arriving file."""
