"""Ingestion, validation and parsing of daily CSV downloads."""
