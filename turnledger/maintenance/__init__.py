"""Batch jobs that ingest, validate and store the event log, and incrementally update stored summaries."""
