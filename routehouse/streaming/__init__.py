"""Structured Streaming jobs: outbox replication, delivery staging, hourly counts, order state, user history.

Each job reads a folder where new Parquet files land, keeps its progress in a
checkpoint, and writes idempotently, so it can be stopped after any batch and
restarted (or have a batch replayed) without losing or repeating rows.
"""
