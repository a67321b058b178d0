"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the stored tables and returns its result.

Jobs that write files take an ``output_dir``, which defaults to a new directory under the session's
checkpoint directory. Each ``<topic>_sql`` module holds plain DuckDB SQL reference queries for the
exact jobs in ``<topic>``, and the tests check the jobs' results against them.
"""
