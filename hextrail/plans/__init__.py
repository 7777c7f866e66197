"""Predefined queries over a directory of Parquet tables.

Every plan is a function of ``(spark, tables_dir)`` that returns a DataFrame. Plans that write output also
take an ``output_dir``, which defaults to a new directory in the shared scratch space. The matching ``*_sql``
module holds the DuckDB reference queries that the tests compare the plans against.
"""
