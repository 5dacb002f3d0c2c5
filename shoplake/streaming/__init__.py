"""Structured Streaming jobs: order and buffer ingest, click landing, windowed counts.

Each micro-batch is written with ``foreachBatch`` into folders named by the
batch id (overwritten, never appended), so a retried batch replaces its own
output and the sinks stay exactly-once on top of Spark's checkpoint.
"""
