"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive weeks late and must still be processed, so no watermark can be used to evict state.
To avoid an unbounded state store, each job keeps its state in time-partitioned tables, and a
micro-batch reads and rewrites only the affected partitions.
"""
