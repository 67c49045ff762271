"""Models trained on the purchase history.

Training uses aggregations and inference uses joins, so fitting takes a few scans at any data volume
and a fitted model is a set of ordinary tables. Training excludes data dated on or after the cutoff.
"""
