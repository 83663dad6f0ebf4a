"""Batch jobs that run operators and write the results. All are safe to interrupt and rerun."""
