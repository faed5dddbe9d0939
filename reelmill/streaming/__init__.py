"""Structured Streaming jobs that update tables incrementally.

Tables converge to the same result even with late, duplicate or out-of-order rows. This rules out
event-time watermarks, which drop late rows. State that would grow unbounded in Spark's state store
without a watermark, such as one row per user and movie, is merged into the output table instead.
"""
