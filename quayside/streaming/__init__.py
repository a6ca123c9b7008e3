"""Streaming jobs that ingest and apply files as they arrive.

Changes can arrive arbitrarily late, so a watermark cannot bound the state store. Instead, each job
keeps its state in its own target table and merges every micro-batch idempotently. Combined with
Spark's checkpointing, this applies each file exactly once.
"""
