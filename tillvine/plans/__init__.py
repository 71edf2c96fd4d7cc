"""Predefined queries over a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new
directory under ``spark.checkpoint.dir``. To choose the output paths, call the underlying job in
``tillvine.jobs`` or ``tillvine.streaming`` directly.

Each module has a ``_sql`` counterpart with equivalent DuckDB queries, where the logic can be
expressed in SQL. The tests use these as reference implementations.
"""
