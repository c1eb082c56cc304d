"""Jobs: read a folder of raw tables, run operators, write outputs, return a result.

Each public function takes ``(spark, data_dir)`` where ``data_dir`` holds the
raw tables as ``<name>.parquet``. Written tables go under the warehouse folder
(see :func:`shoplens.sources.sinks.warehouse_dir`).
"""
