"""Core DataFrame transformations: cleaning, Gold tables and the report."""
