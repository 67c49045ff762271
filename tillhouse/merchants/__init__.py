"""Merchant dimension maintenance, history, and audits of how its data quality affects sales metrics."""
