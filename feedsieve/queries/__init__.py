"""Predefined queries over a directory of Parquet tables, as described in ``sources.tables``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also take
an ``output_dir``, which defaults to a new directory in the shared scratch space. The ``sql``
directory contains the equivalent DuckDB SQL for each query that can be expressed in SQL.
"""
