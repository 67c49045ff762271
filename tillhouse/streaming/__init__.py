"""Structured Streaming jobs that incrementally update tables as files arrive.

Purchases can arrive days or months late and must still be counted, so no job drops rows with a
watermark. State that grows only with calendar time is kept in Spark's state store. Per-merchant and
per-purchase state is kept in the output table, where each batch rewrites only affected partitions.
"""
