"""Structured Streaming jobs over arriving crawl files."""
