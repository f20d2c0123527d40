"""Structured Streaming jobs. Each processes the available input, updates its tables and then stops.

Late records are always accepted, so there is no watermark that would let Spark evict state. Most jobs
therefore keep their state in date-partitioned tables, where a micro-batch only processes the dates it
affects. Every micro-batch is idempotent, which makes restarts safe.
"""
