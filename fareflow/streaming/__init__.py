"""Structured Streaming jobs: the ride archive, the metric sinks and their orchestration."""
