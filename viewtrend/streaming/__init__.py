"""Structured Streaming versions of the reports, fed by daily folders as they arrive.

Each job takes a streaming DataFrame (usually :func:`viewtrend.streaming.sources.landed_stream`
over a day-partitioned landing folder), a result location and a checkpoint location, and
returns the started query.  Aggregated results are rewritten after each micro-batch through
``foreachBatch``; rewriting is idempotent, so a batch replayed after a restart leaves the same
table, and the checkpoint holds offsets and aggregation state so nothing is lost or counted
twice.
"""
