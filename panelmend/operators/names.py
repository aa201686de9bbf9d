"""Column names as arguments."""

from __future__ import annotations

from collections.abc import Sequence

ColumnNames = str | Sequence[str]


def as_column_names(names: ColumnNames) -> tuple[str, ...]:
    """Accept one column name wherever several are allowed."""
    return (names,) if isinstance(names, str) else tuple(names)


def quoted(name: str) -> str:
    """A column name as an identifier, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"
