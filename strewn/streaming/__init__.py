"""Structured Streaming jobs: continuous import, running counts, change-feed upserts, windowed counts."""
