"""The queries, each a function of ``(spark, data_dir)`` over a folder of Parquet tables."""
