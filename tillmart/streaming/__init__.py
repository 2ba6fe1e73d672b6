"""Structured Streaming jobs that incrementally update result tables.

Duplicate and late records can arrive months later and must still be counted exactly once, so no
job sets a watermark. Results do not depend on arrival order, batching or restarts.
"""
