"""Card-purchase analytics on Spark: from raw files to layered tables, reports and models."""

__version__ = "0.1.0"
