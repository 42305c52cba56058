"""Structured Streaming versions of the staging, identity, activity and credit jobs."""
