"""Queries and jobs for each business domain.

Functions that take ``(spark, data_dir)`` read their tables from that directory and return a DataFrame. Those
that also write accept an ``output`` location, which defaults to the cluster's shared directory. For the exact
queries, the adjacent ``sql.py`` provides equivalent DuckDB SQL that the tests use as a reference.
"""
