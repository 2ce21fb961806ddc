"""Structured Streaming jobs that incrementally update stored tables.

None of the jobs drops late data. Spark replays interrupted micro-batches, so all writes are idempotent.
Combined with checkpointing, this gives exactly-once results across restarts.
"""
