"""Structured Streaming jobs that keep tables current between daily refreshes.

Every job gives the same result regardless of input order and batching, and resumes from its checkpoint without
losing or duplicating rows. No watermark is used, because updates must be applied however late they arrive.
"""
