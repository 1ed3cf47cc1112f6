"""Structured Streaming jobs that incrementally update tables while a crawl or export runs."""
