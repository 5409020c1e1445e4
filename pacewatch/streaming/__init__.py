"""Structured Streaming jobs for the detector and the tables derived from the live feeds.

Each ``*_job`` function defines a named query and its sink; ``runner.Runner`` runs them.
"""
