"""Readers and writers: CSV files, message topics, stored tables and scratch space."""
