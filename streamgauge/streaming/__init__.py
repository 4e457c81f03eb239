"""Structured Streaming jobs that read from topics and write to sinks."""
