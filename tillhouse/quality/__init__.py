"""Data quality checks for incoming values, declared schemas, deliveries and missing categories."""
