"""The baseball jobs, each a DataFrame function plus a ``(spark, data_dir)`` job."""
