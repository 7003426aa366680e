"""Structured Streaming jobs over the landed transaction feed and profile writes."""
