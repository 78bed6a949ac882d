"""All reports and jobs, exposed as ``(spark, data_dir)`` functions over a directory of Parquet tables.

Input tables are read-only. Jobs that write data run on an isolated copy in the shared scratch directory and
return their output. Where a result can be expressed in DuckDB SQL, a ``<NAME>_SQL`` reference query is defined
next to the function, and the tests compare the two results.
"""
