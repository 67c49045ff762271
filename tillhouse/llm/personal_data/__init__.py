"""Detect and mask personal data (PII) using exact patterns and weak supervision."""
