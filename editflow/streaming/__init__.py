"""Structured Streaming jobs: watermarked rollups, replay-safe sinks, feed ingest."""
