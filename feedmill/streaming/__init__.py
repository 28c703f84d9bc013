"""Structured Streaming jobs that update the lakehouse layers as files arrive."""
