"""Where data comes from and goes to.

- ``landed``: landed tables, one Parquet table per name under a folder
- ``files``: monthly feed files in landing folders: discovery, reading, validation
- ``catalog``: raw tables, the partitioned unified table, partition writes, table metadata
- ``export``: partitioned Parquet export for outside engines
- ``workspace``: work folders and scratch databases under ``spark.checkpoint.dir``
"""
