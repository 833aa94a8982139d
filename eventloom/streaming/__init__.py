"""Structured Streaming jobs that update stores and results as new files arrive."""
