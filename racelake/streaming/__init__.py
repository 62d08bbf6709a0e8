"""Structured Streaming jobs over results, lap times and pit stops."""
