"""Structured Streaming jobs that process files as they arrive.

Late rows must never be dropped, so watermarks cannot be used to expire Spark's streaming state.
State is kept in the output tables instead, and every micro-batch is applied idempotently. This
gives exactly-once results across restarts.
"""
