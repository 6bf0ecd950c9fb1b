"""Structured Streaming jobs that keep tables current as fact files arrive."""
