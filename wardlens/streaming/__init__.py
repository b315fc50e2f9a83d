"""Structured Streaming jobs that incrementally update tables and reports as files arrive."""
