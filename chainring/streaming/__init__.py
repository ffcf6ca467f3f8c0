"""Structured Streaming jobs with results independent of batching, arrival order and restarts.

Records are accepted however late they arrive, so no watermark could evict state from Spark's state
store, which also cannot split a hot key. The jobs therefore persist their state in partitioned
tables, and each micro-batch reads only the partitions it affects.
"""
