"""Streaming jobs that update tables incrementally as files arrive.

Rows can arrive many days late and must not be dropped, so no watermark could ever evict entries
from Spark's state store. Row-level state is therefore kept in stored tables, partitioned by
event-time week, and each micro-batch reads only the dates it affects. Each job is an object that
exposes its outputs; run it with :func:`shelfgap.streaming.deliveries.run_stream`.
"""
