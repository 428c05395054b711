"""Streaming jobs.

Each job reads from a ``source`` directory, writes tables under ``output`` and checkpoints its progress
under ``state``. It can be stopped at any point and restarted without losing or duplicating rows.
"""
