"""Structured Streaming jobs: incremental speed fractions, landing
estimates, surveillance ingest and flight-table merges.  Each keeps its
progress in a checkpoint folder, so a restarted query resumes without
losing or repeating input."""
