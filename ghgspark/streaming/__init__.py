"""Structured Streaming jobs: exactly-once inventory file ingest, the daily-to-annual
roll-up that accepts late rows, and the newest snapshot release per gas."""
