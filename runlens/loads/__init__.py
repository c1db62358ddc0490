"""Batch jobs that write to stored tables. Each is safe to retry after a failure."""
