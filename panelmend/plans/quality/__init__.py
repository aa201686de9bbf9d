"""Data-quality reports: raw data profiling to guide the cleaning rules, and release checks for the silver tables."""
