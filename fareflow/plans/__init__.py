"""Batch jobs that write: archive compaction, metric backfill, published messages."""
