"""Sinks for text lines and messages."""
