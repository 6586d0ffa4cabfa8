"""Structured Streaming jobs.

Each job reads landed files as a stream and handles every micro-batch
with ``foreachBatch``.  Batch results are written to a per-batch folder
(``batch_id=N``) that a replay of the same batch overwrites, and merged
with an order-independent rule (minimum, maximum, latest-by, distinct),
so a restart after a stop neither loses nor repeats work, and rows that
arrive late are merged by their own dates, not by arrival.
"""
