"""Tokenising text and tag lists into arrays.

A tag or move list is split on any run of Unicode white space (tabs and
doubled or edge spaces included) and empty pieces are dropped.  Tags keep
their case: ``Fork`` and ``fork`` are different tags, and ``mate`` does not
match ``mateInTwo``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of Unicode White_Space characters (Java's \s under UNICODE_CHARACTER_CLASS).
WHITE_SPACE = r"(?U)\s+"


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: Column | str) -> Column:
    """Tokens of a text column; NULL and blank text give an empty array."""
    return F.coalesce(F.array_remove(F.split(_col(c), WHITE_SPACE), ""), empty_strings())


def distinct_tokens(c: Column | str) -> Column:
    """Tokens of a text column with repeats removed, the first kept."""
    return F.array_distinct(tokens(c))


def element_tokens(c: Column | str) -> Column:
    """Tokens of every element of an array of text, in element order, first
    occurrence kept.  NULL arrays, NULL elements and blank elements give
    nothing, and one element may carry several tags."""
    arr = F.coalesce(_col(c), empty_strings())
    return F.array_distinct(F.flatten(F.transform(arr, lambda e: tokens(e))))


def with_wildcard(c: Column | str) -> Column:
    """The tags of a row plus the wildcard ``''`` that stands for "any tag"."""
    return F.array_union(F.array(F.lit("")), _col(c))


def any_tokens(c: Column | str, data_type, distinct: bool = True) -> Column:
    """Tokens of a column that may hold text or a list of text, chosen from
    its data type.  Tag columns drop repeats (first kept); move lists keep
    every token."""
    from pyspark.sql.types import ArrayType
    if isinstance(data_type, ArrayType):
        flat = F.flatten(F.transform(F.coalesce(_col(c), empty_strings()), lambda e: tokens(e)))
        return F.array_distinct(flat) if distinct else flat
    return distinct_tokens(c) if distinct else tokens(c)
