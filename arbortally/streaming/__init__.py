"""Structured Streaming jobs that incrementally update result tables and resume from checkpoints."""
