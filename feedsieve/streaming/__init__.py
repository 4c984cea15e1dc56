"""Streaming versions of the daily job's stages.

Results match a batch run regardless of micro-batch boundaries. Late rows must never be dropped, so
there is no watermark to expire per-row state. That state is instead stored in date-partitioned
Parquet, where a micro-batch reads only the partitions it touches and old partitions add no
overhead. Spark's state store holds only daily aggregates. All writes are idempotent, so a stream
can be stopped and restarted at any point.
"""
