"""Text cleaning expressions. Letter matching is ASCII-only; whitespace matching is Unicode-aware."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    initcap,
    lit,
    regexp_replace,
    split,
    transform,
)

# Building blocks for the `allowed_chars` argument of `remove_disallowed_chars`. Java matches an explicit
# character list about three times faster than multiple ranges.
LETTERS = string.ascii_letters
DIGITS = string.digits
WHITE_SPACE = r"\p{IsWhite_Space}"

# Every character with the Unicode White_Space property. Exclude the four separator controls that `isspace` adds.
WHITE_SPACE_CHARACTERS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


def remove_disallowed_chars(text: Column, allowed_chars: str) -> Column:
    """Remove every character not in `allowed_chars`, the body of a regex character class."""
    return regexp_replace(text, f"[^{allowed_chars}]+", "")


def keep_digits(text: Column) -> Column:
    """Keep only the digits 0-9, including leading zeros. Signs and dots are removed."""
    return remove_disallowed_chars(text, DIGITS)


def keep_decimal_chars(text: Column) -> Column:
    """Keep only digits and dots. Signs are removed."""
    return remove_disallowed_chars(text, DIGITS + ".")


def symbols_to_spaces(text: Column) -> Column:
    """Replace each character that is neither a letter nor whitespace with a space."""
    return regexp_replace(text, f"[^{LETTERS}{WHITE_SPACE}]", " ")


def strip_whitespace(text: Column) -> Column:
    """Strip all leading and trailing whitespace; Spark's `trim` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE_CHARACTERS))


def title_case(text: Column) -> Column:
    """Convert each run of letters to title case: `j.r.mcDONALD` becomes `J.R.Mcdonald`."""
    # `initcap` only treats spaces as word boundaries, so split after each non-space separator.
    segments = split(text, f"(?<=[^{LETTERS} ])")
    return array_join(transform(segments, lambda segment: initcap(segment)), "")


def digit_shape(text: Column) -> Column:
    """Replace each run of digits with a single `9`, so that `28_` and `1097_` map to the same pattern."""
    return regexp_replace(text, f"[{DIGITS}]+", "9")
