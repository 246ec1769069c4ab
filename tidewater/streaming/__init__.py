"""Incremental jobs on Structured Streaming with checkpoints and idempotent sinks."""
