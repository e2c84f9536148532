"""Structured Streaming implementations of the jobs.

No job uses a watermark, so late data is never dropped. State that grows with the input could never be evicted from
the state store, so it is kept in partitioned tables, where each micro-batch reads only the partitions it affects.
Every micro-batch is idempotent, which gives exactly-once results across restarts.
"""
