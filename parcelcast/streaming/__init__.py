"""Structured Streaming jobs: ingest of landing sale files and scoring of listings."""
