"""File-based batch jobs: layer builds, the daily refresh, reporting and catalog registration."""
