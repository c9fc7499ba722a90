"""Every job and report exposed as a function of ``(spark, data_dir)``.

``data_dir`` is a warehouse or a folder of named tables, such as ``postings.parquet``. It is treated as
read-only: queries that run a write job send its output to a scratch directory that exists for the
lifetime of the Spark application, and return the written data.

Where a result can be expressed exactly in SQL, a ``*_SQL`` constant next to the function holds the
DuckDB reference query, over views named after the tables. The tests compare the two results.
"""
