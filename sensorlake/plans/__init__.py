"""Jobs: each binds the API tables and storage locations to the operators.

Every job takes ``(spark, tables_dir)`` first, where ``tables_dir`` holds the
API tables as ``<name>.parquet``, followed by keyword parameters with
defaults, and returns a DataFrame.
"""
