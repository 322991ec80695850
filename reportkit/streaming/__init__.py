"""Structured Streaming sources and continuous jobs with per-batch idempotent outputs."""
