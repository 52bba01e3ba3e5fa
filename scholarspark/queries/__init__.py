"""Predefined queries and jobs over a directory of input tables.

Each is a function of ``(spark, sf_dir)`` that returns a DataFrame, where ``sf_dir`` holds the tables defined in
``sources.tables``. The inputs are never modified: a job that writes gets its own warehouse under
``spark.checkpoint.dir``. Where a result can be expressed in SQL, a ``.sql`` file next to the function provides
an independent DuckDB reference implementation, and the tests compare the two.
"""
