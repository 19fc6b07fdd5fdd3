"""Worksheet and answer-key tables: the content a renderer lays out.

Each request's exported selection becomes numbered rows, two puzzles per
worksheet page, with the side to move, the trigger move and a summary of the
request's filters.  The answer key carries the numbered solution line in
coordinate notation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fianchetto.functions import chess
from fianchetto.functions.labels import filter_summary, side_to_move
from fianchetto.functions.tokens import tokens
from fianchetto.operators.board import solution_line

PUZZLES_PER_PAGE = 2


def described(puzzles: DataFrame, solutions: DataFrame | None = None) -> DataFrame:
    """What the sheets say about each puzzle, whoever gets it."""
    trigger = F.try_element_at(tokens("moves"), F.lit(1))
    black = (chess.black_to_play(F.col("fen")) + F.when(trigger.isNotNull(), 1).otherwise(0)) % 2 == 1
    shown = puzzles.select("puzzle_id", black.alias("black"), trigger.alias("trigger"),
                           *([solution_line().alias("solution")] if solutions is None else []))
    return shown if solutions is None else shown.join(solutions, "puzzle_id")


def summaries(normalized: DataFrame) -> DataFrame:
    summary = filter_summary(F.col("theme"), F.col("opening"), F.col("min_rating"), F.col("max_rating"))
    return normalized.select("request_id", summary.alias("summary"))


def sheet_lines(selection: DataFrame, normalized: DataFrame, puzzles: DataFrame,
                solutions: DataFrame | None = None) -> DataFrame:
    """Every row of ``selection`` with all that a worksheet or an answer key
    says about it: ``black`` (whether Black is to move), ``trigger``,
    ``solution``, ``set_size`` and ``summary``.

    Puzzles are described once, however many requests have them, and the
    summary, the widest column, comes last: after that rows move no more. They
    are sorted by request within each task.  ``solutions`` (``puzzle_id,
    solution``) may give other solution lines than coordinate notation.
    """
    shown = described(puzzles, solutions)
    return (selection.join(shown, "puzzle_id").join(summaries(normalized), "request_id")
            .withColumn("set_size", F.count(F.lit(1)).over(Window.partitionBy("request_id")).cast("int"))
            .sortWithinPartitions("request_id", "position"))


def shared_lines(asked: DataFrame, lists: DataFrame, normalized: DataFrame, puzzles: DataFrame) -> DataFrame:
    """The same columns for requests that share selections: ``asked`` has each
    request's ``set``, and ``lists`` the ``puzzle_id`` and ``rating`` lists of
    every set. Picks meet their puzzles once per set, however many requests
    have it, and a described selection moves as one row."""
    picks = lists.select("set", F.posexplode(F.arrays_zip("puzzle_id", "rating")).alias("before", "pick")).select(
        "set", (F.col("before") + 1).cast("int").alias("position"), "pick.*")
    line = F.struct("position", "puzzle_id", "rating", "black", "trigger", "solution")
    sheet = picks.join(described(puzzles), "puzzle_id").groupBy("set").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    return asked.join(summaries(normalized), "request_id").join(sheet, "set").select(
        "request_id", "summary", F.size("lines").alias("set_size"), F.inline("lines"))


def worksheet(lines: DataFrame) -> DataFrame:
    n = F.col("position")
    return lines.select(
        "request_id", n.cast("int").alias("number"),
        (F.floor((n - 1) / PUZZLES_PER_PAGE) + 1).cast("int").alias("page"),
        ((n - 1) % PUZZLES_PER_PAGE).cast("int").alias("slot"),
        "puzzle_id", F.col("rating").cast("int"), side_to_move(F.col("black")).alias("side_to_move"), "trigger", "summary")


def answer_key(lines: DataFrame) -> DataFrame:
    return lines.select(
        "request_id", F.col("position").cast("int").alias("number"), "puzzle_id", F.col("rating").cast("int"),
        side_to_move(F.col("black")).alias("side_to_move"), "solution", "set_size", "summary")


def worksheet_rows(selection: DataFrame, normalized: DataFrame, puzzles: DataFrame) -> DataFrame:
    return worksheet(sheet_lines(selection, normalized, puzzles))


def answer_key_rows(selection: DataFrame, normalized: DataFrame, puzzles: DataFrame,
                    algebraic: bool = False) -> DataFrame:
    """Answer-key rows.  With ``algebraic`` the solution moves are written in
    standard algebraic notation, computed once per selected puzzle."""
    solutions = None
    if algebraic:
        from fianchetto.operators.rules import san_solution
        # The selected ids are written once so the notation plan, which is
        # large, does not carry the selection's plan inside it.
        ids = selection.select("puzzle_id").distinct().checkpoint(eager=True)
        solutions = san_solution(puzzles.join(ids, "puzzle_id", "left_semi"))
    return answer_key(sheet_lines(selection, normalized, puzzles, solutions))


def export_summary(requests: DataFrame, worksheet: DataFrame, selection: DataFrame) -> DataFrame:
    """Per request: puzzles on its sheet, pages, and where they came from
    (``none`` when it has no selection)."""
    per = worksheet.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("puzzles"), F.max("page").cast("int").alias("pages"))
    source = selection.groupBy("request_id").agg(F.first("source").alias("source"))
    return (requests.select("request_id").join(per, "request_id", "left").join(source, "request_id", "left")
            .select("request_id", F.coalesce("puzzles", F.lit(0)).cast("int").alias("puzzles"),
                    F.coalesce("pages", F.lit(0)).cast("int").alias("pages"),
                    F.coalesce("source", F.lit("none")).alias("source")))
