"""Streaming jobs that incrementally update stored tables.

Records can arrive days late and none may be dropped, so a watermark could never evict state from
Spark's state store. Each job instead keeps its state in its target table, and a micro-batch reads
only the part it affects. Tables track their committed batches, so replays are idempotent.
"""
