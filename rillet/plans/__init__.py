"""End-to-end jobs. Each takes ``(spark, base)`` where ``base`` is a folder of Parquet tables."""
