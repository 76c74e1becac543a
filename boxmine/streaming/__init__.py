"""Structured Streaming jobs.

Each job takes streaming DataFrames and a checkpoint location, and returns the running query. By
default it processes the available data and stops; with an ``interval`` such as ``"1 minute"`` it
keeps running. No job sets a watermark, because messages can be days late and must not be dropped.
"""
