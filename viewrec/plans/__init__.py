"""Batch jobs that read source tables and write results. Each is safe to interrupt at any point and rerun."""
