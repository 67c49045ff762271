"""Analyses that extend the five business questions, from top merchants to opening times."""
