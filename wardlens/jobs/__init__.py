"""Batch jobs that write tables. Each takes its paths as arguments and is safe to rerun after an interruption."""
