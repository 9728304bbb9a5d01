"""Structured Streaming jobs over the rating change feed and feed landings."""
