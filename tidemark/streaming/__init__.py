"""Structured Streaming forms of the history append, cleaning, counting and drift jobs."""
