"""Predefined reports and trial runs over a directory of the lender's tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame, using the default settings. A query that runs a job
writes the job's tables to a new scratch directory and reads its result from them. Each module has a companion
``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
