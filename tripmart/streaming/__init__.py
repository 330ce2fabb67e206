"""Structured Streaming jobs: file ingestion, running hourly counts, run status.

Each job runs with ``trigger(availableNow=True)``: it processes everything
that has arrived since its last run and stops, keeping its progress in a
checkpoint folder so that the next run resumes exactly where it left off.
"""
