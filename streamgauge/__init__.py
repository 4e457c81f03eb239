"""Streaming and batch word counts and per-device sensor rollups over message topics."""
