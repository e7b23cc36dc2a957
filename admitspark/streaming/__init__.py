"""Structured Streaming jobs for the request stream, pages and statistics."""
