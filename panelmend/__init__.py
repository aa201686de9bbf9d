"""Cleaning and analysis of panel data on Spark.

A panel is a table with one row per entity per period, such as monthly credit records. `functions` and
`operators` work on any panel, `sources` reads and writes tables, and `plans` and `streaming` contain the jobs
for a lender's credit records.
"""

from panelmend.operators import impute
from panelmend.operators.history import History
from panelmend.operators.panel import Panel, group_transform
from panelmend.session import build_session

__all__ = ["History", "Panel", "build_session", "group_transform", "impute"]
__version__ = "0.2.0"
