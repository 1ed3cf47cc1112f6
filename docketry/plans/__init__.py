"""Batch jobs that write tables: the global index, crawl merges and research projects."""
