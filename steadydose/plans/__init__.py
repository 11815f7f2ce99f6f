"""Job definitions. Each reads its tables from ``data_dir``, runs operators and returns a DataFrame.

Every job is a function of ``(spark, data_dir)``; any other parameters have defaults. Jobs that
write output take a ``destination``, which defaults to a new scratch directory.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries. These favour
readability over scalability, and the tests use them as reference implementations.
"""
