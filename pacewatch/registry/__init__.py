"""Validate the vehicle and camera registry files and load them into the store."""
