"""Structured Streaming jobs.

Each `start_*` function takes streaming DataFrames and an `Output`, and returns the running query. Without
an `interval`, the query processes all available data and stops. Restarting with the same output resumes
from the checkpoint. No job sets a watermark, because late data must never be dropped.
"""
