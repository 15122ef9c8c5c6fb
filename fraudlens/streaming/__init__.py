"""Structured Streaming jobs: continuous scoring, alert ingestion and
statistics, the streaming archive, intake and tumbling totals."""
