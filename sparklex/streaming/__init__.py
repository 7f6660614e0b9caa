"""Structured Streaming jobs: message topic, graph and record upserts."""
