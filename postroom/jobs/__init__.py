"""Batch jobs. Each takes input paths and an output directory, and is safe to rerun."""
