"""Structured Streaming jobs that keep the clean tables and views current.

Each job reads a feed as a stream of new files and applies every
micro-batch with ``foreachBatch``.  Sinks are idempotent: upserts keep the
greater row per key, and appends go to a folder named by the batch id, so a
batch replayed after a restart neither loses nor double counts rows.  No
watermark drops late rows; a late revision is merged like any other.
"""
