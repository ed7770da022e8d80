"""Structured Streaming occupancy jobs, their sinks and the five-query service."""
