"""Restartable source-to-sink batch jobs."""
