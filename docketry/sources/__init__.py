"""Readers and writers for input tables, crawl folders, CSV files and stored tables."""
