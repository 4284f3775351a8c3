"""Structured Streaming jobs that incrementally update store tables as input files arrive."""
