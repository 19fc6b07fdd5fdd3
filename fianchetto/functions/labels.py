"""Display texts built from query results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status texts shown after a selection.
NO_RESULTS = "No puzzles found for these filters"
SHORT = "{found} of {n} puzzles found"
FULL = "{found} puzzles selected"

# Defaults in a sheet's filter summary.
ALL_THEMES = "All themes"
ALL_OPENINGS = "All openings"
SUMMARY_SEPARATOR = "  |  "

WHITE_TO_MOVE = "White to move"
BLACK_TO_MOVE = "Black to move"

EN_DASH = "–"


def status_text(found: Column, n: Column) -> Column:
    return (F.when(found == 0, F.lit(NO_RESULTS))
            .when(found < n, F.format_string("%d of %d puzzles found", found.cast("bigint"), n.cast("bigint")))
            .otherwise(F.format_string("%d puzzles selected", found.cast("bigint"))))


def count_label(count: Column) -> Column:
    """``{count div 1000}K+`` from 1,000 up, else the number itself."""
    return F.when(count >= 1000, F.concat(F.floor(count / 1000).cast("bigint").cast("string"), F.lit("K+"))) \
        .otherwise(count.cast("string"))


def thousands(count: Column) -> Column:
    """The number with comma thousands separators."""
    return F.format_number(count, 0)


def range_label(lo: Column, hi: Column) -> Column:
    return F.concat_ws(f" {EN_DASH} ", lo.cast("string"), hi.cast("string"))


def filter_summary(theme: Column, opening: Column, lo: Column, hi: Column) -> Column:
    """``theme  |  opening  |  Rating lo - hi`` with the defaults for any tag."""
    t = F.coalesce(F.nullif(theme, F.lit("")), F.lit(ALL_THEMES))
    o = F.coalesce(F.nullif(opening, F.lit("")), F.lit(ALL_OPENINGS))
    return F.concat(t, F.lit(SUMMARY_SEPARATOR), o, F.lit(SUMMARY_SEPARATOR),
                    F.format_string("Rating %d - %d", lo, hi))


def side_to_move(black: Column) -> Column:
    return F.when(black, F.lit(BLACK_TO_MOVE)).otherwise(F.lit(WHITE_TO_MOVE))
