"""Data sources and sinks for the jobs."""
