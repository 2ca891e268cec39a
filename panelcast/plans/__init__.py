"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads its tables from ``data_dir`` and returns a DataFrame.

Jobs that write output also take ``output_dir``. If it is omitted, they write to a new folder under
``spark.checkpoint.dir`` and log its path. The ``*_sql`` modules contain equivalent DuckDB
reference queries, which the tests use to verify the job results.
"""
