"""Instantaneous and average speed checks, shared by the batch and streaming pipelines."""
