"""End-to-end jobs over a folder of survey tables, each ``(spark, tables_dir) -> DataFrame``."""
