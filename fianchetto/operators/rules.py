"""Move legality and algebraic notation over whole catalogues.

A fold over each move list records the position before every ply (board,
side to move, castling rights, en passant square); the positions are then
exploded to one row per ply, so the rule expressions run as ordinary
columns, with the board after the move computed once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fianchetto.functions import chess, rules
from fianchetto.functions.notation import algebraic
from fianchetto.functions.tokens import tokens
from fianchetto.operators.board import solution_line

STATE = "struct<board:string,white:boolean,castling:string,ep:string>"


def ply_positions(puzzles: DataFrame) -> DataFrame:
    """One row per ply of every flat stored puzzle with a well-formed
    position: ``puzzle_id, ply, uci`` and the position before the ply."""
    fen = F.col("fen")
    start = F.struct(
        chess.board_of(fen).alias("board"),
        (chess.fen_field(fen, 2) == "w").alias("white"),
        F.coalesce(chess.fen_field(fen, 3), F.lit("-")).alias("castling"),
        F.coalesce(chess.fen_field(fen, 4), F.lit("-")).alias("ep"))

    def step(acc, mv):
        now = acc["now"]
        nxt = F.struct(
            chess.apply_trigger(now["board"], mv).alias("board"),
            (~now["white"]).alias("white"),
            rules.next_castling(now["castling"], mv).alias("castling"),
            rules.next_en_passant(now["board"], mv).alias("ep"))
        return F.struct(nxt.alias("now"), F.array_append(acc["seen"], now).alias("seen"))

    staged = puzzles.select("puzzle_id", tokens("moves").alias("_moves"), start.alias("_start"),
                            chess.fen_field(fen, 2).alias("_side"))
    init = F.struct(F.col("_start").alias("now"), F.array().cast(f"array<{STATE}>").alias("seen"))
    folded = staged.where(F.col("_start.board").isNotNull() & F.col("_side").isin("w", "b")).select(
        "puzzle_id", "_moves", F.aggregate("_moves", init, step).alias("_acc"))
    return folded.select("puzzle_id", "_moves", F.posexplode("_acc.seen").alias("ply", "pos")).select(
        "puzzle_id", F.col("ply").cast("int"), F.element_at("_moves", F.col("ply") + 1).alias("uci"),
        "pos.board", "pos.white", "pos.castling", "pos.ep")


def _with_after(plies: DataFrame) -> DataFrame:
    """Each ply with its move's parts, the board after it and both kings'
    squares on that board, selected once so the rule expressions refer to
    them as columns."""
    board, uci = F.col("board"), F.col("uci")
    staged = plies.select("*", *rules.move_parts(board, uci),
                          chess.apply_trigger(board, uci).alias("after"))
    white = rules.is_white(F.col("_piece"))
    return staged.select("*", rules.king_square(F.col("after"), F.col("white")).alias("_own_king"),
                         rules.king_square(F.col("after"), ~white).alias("_their_king"))


def moves_legality(puzzles: DataFrame) -> DataFrame:
    """Puzzles whose trigger or solution holds a move that is not legal,
    with the first such ply, and puzzles whose position cannot be read."""
    fen = F.col("fen")
    unreadable = puzzles.where(
        F.size(tokens("moves")) > 0).where(
        chess.board_of(fen).isNull() | ~F.coalesce(chess.fen_field(fen, 2), F.lit("")).isin("w", "b")
        | (F.instr(F.coalesce(chess.board_of(fen), F.lit("")), "K") == 0)
        | (F.instr(F.coalesce(chess.board_of(fen), F.lit("")), "k") == 0)).select(
        "puzzle_id", F.lit(None).cast("int").alias("ply"), F.lit(None).cast("string").alias("uci"),
        F.lit("bad_position").alias("problem"))
    readable = puzzles.join(unreadable.select("puzzle_id"), "puzzle_id", "left_anti")
    checked = _with_after(ply_positions(readable)).withColumn(
        "legal", rules.legal(F.col("board"), F.col("white"), F.col("castling"), F.col("ep"),
                             F.col("uci"), F.col("after"), F.col("_own_king"), parts=True))
    # The first illegal ply is found inside the aggregation rather than by a
    # filter, which the optimizer would push below the legality expression
    # and so copy it into the scan.
    first_bad = checked.groupBy("puzzle_id").agg(
        F.min(F.when(~F.col("legal"), F.struct("ply", "uci"))).alias("b")).where(F.col("b").isNotNull())
    illegal = first_bad.select(
        "puzzle_id", F.col("b.ply").alias("ply"), F.col("b.uci").alias("uci"),
        F.when(F.col("b.ply") == 0, F.lit("illegal_trigger")).otherwise(F.lit("illegal_solution"))
        .alias("problem"))
    return illegal.unionByName(unreadable)


def san_moves(puzzles: DataFrame) -> DataFrame:
    """Per puzzle with a well-formed position, its moves in algebraic notation."""
    notated = F.udf(algebraic, "array<string>", useArrow=True)
    readable = puzzles.select("puzzle_id", chess.board_of(F.col("fen")).alias("board"), tokens("moves").alias("moves"),
                              chess.fen_field(F.col("fen"), 2).alias("side"))
    return readable.where(F.col("board").isNotNull() & F.col("side").isin("w", "b") & (F.size("moves") > 0)).select(
        "puzzle_id", notated("board", "moves").alias("san"))


def san_solution(puzzles: DataFrame) -> DataFrame:
    """Per puzzle the numbered solution line with moves in algebraic
    notation; puzzles whose position cannot be read keep coordinate moves."""
    moves = san_moves(puzzles)
    joined = puzzles.select("puzzle_id", "fen", "moves").join(moves, "puzzle_id", "left")
    notated = F.coalesce(F.col("san"), tokens("moves"))
    return joined.select("puzzle_id", solution_line("fen", notated).alias("solution"))
