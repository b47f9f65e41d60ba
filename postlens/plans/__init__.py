"""End-to-end jobs: ``(spark, folder) -> DataFrame`` over the named tables."""
