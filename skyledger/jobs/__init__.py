"""Batch jobs for publishing to topics, maintaining tables and serving data."""
