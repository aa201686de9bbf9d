"""Cleaning pipeline that transforms raw text records into the cleaned panel."""
