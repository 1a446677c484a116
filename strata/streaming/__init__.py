"""Structured Streaming forms of the cleaning, summary and report jobs."""
