"""Predefined jobs. Each takes ``(spark, folder)``, reads its inputs there and returns its result.

Jobs that write data also take ``output``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``..._SQL`` constants are independent DuckDB reference queries over
the input tables; the tests compare each job's result against them.
"""
