"""Dashboard metrics and portfolio reports."""
