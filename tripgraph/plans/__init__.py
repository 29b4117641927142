"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the stored tables as ``<name>.parquet``. Jobs read only the
columns they need, so Parquet scans prune the rest.
"""
