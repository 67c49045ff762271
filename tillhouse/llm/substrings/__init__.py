"""Substring deduplication using per-shard suffix arrays built by external induced sorting."""
