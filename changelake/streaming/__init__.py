"""Structured Streaming jobs: upsert a change topic into the lake table."""
