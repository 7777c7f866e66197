"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark: pings can arrive days late and must still be counted exactly once.
"""
