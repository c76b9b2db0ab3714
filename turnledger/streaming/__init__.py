"""Structured Streaming jobs that incrementally update stored tables as event files arrive.

Events can arrive days late and must not be dropped, so no job uses a watermark: results are
independent of arrival order, micro-batch sizes and restarts. The trade-off is that state grows with
the number of keys, so it is stored in RocksDB or Parquet rather than on the heap.

Jobs without a dedicated reader maintain a table read by ``sources.batch_tables.read_keyed_table``.
"""
