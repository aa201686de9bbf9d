"""Batch jobs for a lender's monthly credit records, built from the generic operators.

Each sub-package contains DataFrame transformations, a `queries` module that runs them on a directory of
Parquet tables, and an independent DuckDB reference implementation of each query in `sql`. The modules in
`steps` contain only queries.
"""
