"""Publish camera event files to topics and decode the messages into typed sightings."""
