"""Structured Streaming: running and stopping jobs, windows, sessions, offsets and word counts."""
