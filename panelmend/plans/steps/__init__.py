"""Queries that run a single operator on full tables, to inspect each cleaning step in isolation."""
