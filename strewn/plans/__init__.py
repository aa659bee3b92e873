"""Whole jobs, each a function ``(spark, tables_dir) -> DataFrame``."""
