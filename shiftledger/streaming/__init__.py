"""Structured Streaming jobs: history upserts, daily hours and departures kept current."""
