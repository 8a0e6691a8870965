"""Predefined jobs over the input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write tables also take an `output` directory. Each module has a companion `<module>_sql` with
equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
