"""Stored tables: insert-if-absent readings, keyed upserts, replicas."""
