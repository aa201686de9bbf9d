"""Generic DataFrame operators for panel data, parameterised by key, sort order and columns."""
