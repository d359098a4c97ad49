"""Structured Streaming jobs that incrementally update tables as warehouse rows arrive."""
