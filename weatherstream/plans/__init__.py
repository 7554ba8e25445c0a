"""Batch jobs that write tables. Each is safe to rerun after a failure."""
