"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries expressible in SQL are defined next to their DuckDB reference SQL, and the tests compare
the results. Queries that persist data write to a new directory under ``spark.checkpoint.dir``.
"""
