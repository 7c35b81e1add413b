"""End-to-end jobs and predefined queries, with one module per domain.

``run_*`` functions are the jobs: they take an input and an output directory. Functions that take
``(spark, data_dir)`` run one query against a directory of the standard tables and write any output
to a new subdirectory of the session's shared directory. Each ``*_sql`` module computes the same results
in DuckDB SQL as an independent check.
"""
