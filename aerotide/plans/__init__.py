"""Queries over the serving tables, the lake and the registry.

Each query has a DataFrame form (``*_of``) that takes the input tables and a
table form that reads them from a folder of Parquet tables. Where the result
can be stated as SQL, the module keeps that SQL beside the query as a
constant; the tests run it on DuckDB over the same files and compare.
"""
