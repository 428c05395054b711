"""Spark jobs and reports for a store-and-forward message exchange."""
