"""Incremental jobs that update the layers without a full rebuild. Every job is idempotent."""
