"""Chess move rules as column expressions over the 64-character board.

These decide whether a coordinate move is legal in a position (piece
patterns, clear paths, pawn pushes and captures, en passant, promotion,
castling through unattacked squares, and the mover's king left safe).  Move
lists are folded ply by ply with Spark's ``aggregate``, so whole catalogues are
checked on the executors.

Squares are addressed by file (0 for a to 7 for h) and rank (1 to 8).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fianchetto.functions import chess

WHITE_PIECES = list("PNBRQK")
BLACK_PIECES = list("pnbrqk")

MOVE = r"^([a-h])([1-8])([a-h])([1-8])([qrbn]?)$"


def _lit(v):
    return v if isinstance(v, Column) else F.lit(v)


def index(file0: Column, rank: Column) -> Column:
    return ((F.lit(8) - rank) * 8 + file0 + F.lit(1)).cast("int")


def on_board(file0: Column, rank: Column) -> Column:
    return (file0 >= 0) & (file0 <= 7) & (rank >= 1) & (rank <= 8)


def at(board: Column, file0: Column, rank: Column) -> Column:
    """The letter on a square, ``.`` when empty, NULL off the board."""
    return F.when(on_board(file0, rank), F.substring(board, index(file0, rank), F.lit(1)))


def file_of(i: Column) -> Column:
    return ((i - F.lit(1)) % 8).cast("int")


def rank_of(i: Column) -> Column:
    return (F.lit(8) - F.floor((i - F.lit(1)) / 8)).cast("int")


def is_white(p: Column) -> Column:
    return p.isin(*WHITE_PIECES)


def is_black(p: Column) -> Column:
    return p.isin(*BLACK_PIECES)


def clear_between(board: Column, sf, sr, tf, tr) -> Column:
    """No piece on the squares strictly between two squares on a line."""
    df, dr = tf - sf, tr - sr
    dist = F.greatest(F.abs(df), F.abs(dr))
    dx, dy = F.signum(df).cast("int"), F.signum(dr).cast("int")
    steps = F.sequence(F.lit(1), F.greatest(dist - F.lit(1), F.lit(1)))
    return (dist <= 1) | F.forall(steps, lambda i: at(board, sf + i * dx, sr + i * dy) == chess.EMPTY)


def attacks(board: Column, p: Column, sf, sr, tf, tr) -> Column:
    """Whether piece ``p`` standing on (sf, sr) attacks (tf, tr)."""
    df, dr = tf - sf, tr - sr
    adf, adr = F.abs(df), F.abs(dr)
    up = F.upper(p)
    straight = ((df == 0) & (dr != 0)) | ((df != 0) & (dr == 0))
    diagonal = (adf == adr) & (adf > 0)
    return (F.when(p == "P", (dr == 1) & (adf == 1))
            .when(p == "p", (dr == -1) & (adf == 1))
            .when(up == "N", ((adf == 1) & (adr == 2)) | ((adf == 2) & (adr == 1)))
            .when(up == "K", F.greatest(adf, adr) == 1)
            .when(up == "R", straight & clear_between(board, sf, sr, tf, tr))
            .when(up == "B", diagonal & clear_between(board, sf, sr, tf, tr))
            .when(up == "Q", (straight | diagonal) & clear_between(board, sf, sr, tf, tr))
            .otherwise(F.lit(False)))


STRAIGHT = [(1, 0), (-1, 0), (0, 1), (0, -1)]
DIAGONAL = [(1, 1), (1, -1), (-1, 1), (-1, -1)]
KNIGHT = [(1, 2), (2, 1), (2, -1), (1, -2), (-1, -2), (-2, -1), (-2, 1), (-1, 2)]
KING = STRAIGHT + DIAGONAL


def first_on_ray(board: Column, tf, tr, dx: int, dy: int) -> Column:
    """The first piece met walking from (tf, tr) in direction (dx, dy), or ''."""
    ray = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(7)),
                                   lambda i: F.coalesce(at(board, tf + i * dx, tr + i * dy), F.lit(""))), "")
    return F.regexp_extract(ray, r"^\.*([^.])", 1)


def attacked_by(board: Column, tf, tr, white: Column) -> Column:
    """Whether any piece of the given colour attacks (tf, tr).

    Looks outward from the square: the first piece on each straight and
    diagonal ray, then the fixed knight, king and pawn squares.
    """
    def mine(letter: str) -> Column:
        return F.when(white, F.lit(letter.upper())).otherwise(F.lit(letter))

    rook_like = F.array(mine("r"), mine("q"))
    bishop_like = F.array(mine("b"), mine("q"))
    straight = F.array(*[first_on_ray(board, tf, tr, dx, dy) for dx, dy in STRAIGHT])
    diagonal = F.array(*[first_on_ray(board, tf, tr, dx, dy) for dx, dy in DIAGONAL])
    near = F.array(*[F.coalesce(at(board, tf + dx, tr + dy), F.lit("")) for dx, dy in KNIGHT])
    ring = F.array(*[F.coalesce(at(board, tf + dx, tr + dy), F.lit("")) for dx, dy in KING])
    # A white pawn attacks from one rank below, a black pawn from one above.
    behind = F.when(white, F.lit(-1)).otherwise(F.lit(1))
    pawns = F.array(*[F.coalesce(at(board, tf + dx, tr + behind), F.lit("")) for dx in (-1, 1)])
    return (F.arrays_overlap(straight, rook_like) | F.arrays_overlap(diagonal, bishop_like)
            | F.array_contains(near, mine("n")) | F.array_contains(ring, mine("k"))
            | F.array_contains(pawns, mine("p")))


def king_square(board: Column, white: Column) -> Column:
    """1-based board index of the king of the given colour, 0 without one."""
    return F.instr(board, F.when(white, F.lit("K")).otherwise(F.lit("k")))


def king_in_check(board: Column, white: Column, king: Column | None = None) -> Column:
    """Whether the king of the given colour is attacked (NULL without one).
    ``king`` is its square index, when already computed."""
    k = king_square(board, white) if king is None else king
    return F.when(k > 0, attacked_by(board, file_of(k), rank_of(k), ~white))


MOVE_PARTS = ["_ok", "_sf", "_sr", "_tf", "_tr", "_promo", "_piece", "_target"]


def move_parts(board: Column, move: Column) -> list[Column]:
    """The parts of a move as named columns, to be selected once and then
    referred to by :meth:`Move.of_columns`."""
    m = Move(board, move)
    return [m.ok.alias("_ok"), m.sf.alias("_sf"), m.sr.alias("_sr"), m.tf.alias("_tf"), m.tr.alias("_tr"),
            m.promo.alias("_promo"), m.piece.alias("_piece"), m.target.alias("_target")]


class Move:
    """The parts of a coordinate move on a board, as columns."""

    @classmethod
    def of_columns(cls, board: Column, move: Column) -> "Move":
        """A move whose parts were selected by :func:`move_parts`."""
        m = cls.__new__(cls)
        m.board, m.move = board, move
        m.ok, m.sf, m.sr, m.tf, m.tr = (F.col(c) for c in ("_ok", "_sf", "_sr", "_tf", "_tr"))
        m.promo, m.piece, m.target = F.col("_promo"), F.col("_piece"), F.col("_target")
        m._derive()
        return m

    def __init__(self, board: Column, move: Column):
        self.board, self.move = board, move
        def letter(group: int) -> Column:
            return F.regexp_extract(move, MOVE, group)

        self.ok = move.rlike(MOVE)
        self.sf = F.ascii(letter(1)) - F.lit(ord("a"))
        self.sr = letter(2).try_cast("int")
        self.tf = F.ascii(letter(3)) - F.lit(ord("a"))
        self.tr = letter(4).try_cast("int")
        self.promo = letter(5)
        self.piece = at(board, self.sf, self.sr)
        self.target = at(board, self.tf, self.tr)
        self._derive()

    def _derive(self):
        self.df, self.dr = self.tf - self.sf, self.tr - self.sr
        self.is_pawn = F.upper(self.piece) == "P"
        self.castles = (F.upper(self.piece) == "K") & (self.sr == self.tr) & (F.abs(self.df) == 2)


def legal(board: Column, white: Column, castling: Column, ep: Column, move: Column,
          after: Column | None = None, own_king: Column | None = None, parts: bool = False) -> Column:
    """Whether ``move`` is legal for the side to move (``white``).  ``after``
    is the board once the move is made and ``own_king`` the mover's king
    square on it, when already computed; ``parts`` says the move's parts are
    already selected as columns."""
    m = Move.of_columns(board, move) if parts else Move(board, move)
    mine = F.when(white, is_white(m.piece)).otherwise(is_black(m.piece))
    target_ok = m.target.isNotNull() & ~F.when(white, is_white(m.target)).otherwise(is_black(m.target))
    fwd = F.when(white, F.lit(1)).otherwise(F.lit(-1))
    start = F.when(white, F.lit(2)).otherwise(F.lit(7))
    last = F.when(white, F.lit(8)).otherwise(F.lit(1))
    dest_name = F.substring(move, 3, 2)
    pawn = (m.is_pawn
            & (((m.df == 0) & (m.dr == fwd) & (m.target == chess.EMPTY))
               | ((m.df == 0) & (m.dr == fwd * 2) & (m.sr == start) & (m.target == chess.EMPTY)
                  & (at(board, m.sf, m.sr + fwd) == chess.EMPTY))
               | ((F.abs(m.df) == 1) & (m.dr == fwd) & ((m.target != chess.EMPTY) | (dest_name == ep))))
            & F.when(m.tr == last, m.promo != "").otherwise(m.promo == ""))
    piece = ~m.is_pawn & (m.promo == "") & attacks(board, m.piece, m.sf, m.sr, m.tf, m.tr)
    home = F.when(white, F.lit(1)).otherwise(F.lit(8))
    corner = F.when(m.tf > m.sf, F.lit(7)).otherwise(F.lit(0))
    right = F.when(white, F.when(m.tf > m.sf, F.lit("K")).otherwise(F.lit("Q"))) \
        .otherwise(F.when(m.tf > m.sf, F.lit("k")).otherwise(F.lit("q")))
    rook = F.when(white, F.lit("R")).otherwise(F.lit("r"))
    step = F.signum(m.df).cast("int")
    castle = F.when(
        (m.sr == home) & (m.sf == 4) & (m.promo == "")
        & F.contains(F.coalesce(castling, F.lit("")), right)
        & (at(board, corner, m.sr) == rook)
        & clear_between(board, m.sf, m.sr, corner, m.sr),
        ~attacked_by(board, m.sf, m.sr, ~white) & ~attacked_by(board, m.sf + step, m.sr, ~white)) \
        .otherwise(F.lit(False))
    shape = F.when(m.castles, castle).when(m.is_pawn, pawn).otherwise(piece)
    shaped = F.when(m.ok & mine & target_ok, shape).otherwise(F.lit(False))
    after = chess.apply_trigger(board, move) if after is None else after
    # The king-safety scan is the costly part, so it runs only for well-shaped moves.
    safe = F.when(shaped, ~king_in_check(after, white, own_king)).otherwise(F.lit(False))
    return F.coalesce(safe, F.lit(False))


def next_castling(castling: Column, move: Column) -> Column:
    """Castling rights after a move: a king or rook leaving home, or a rook
    taken on its corner, loses the right."""
    frm, to = F.substring(move, 1, 2), F.substring(move, 3, 2)
    out = F.coalesce(castling, F.lit(""))
    for square, lost in (("e1", "[KQ]"), ("e8", "[kq]"), ("h1", "K"), ("a1", "Q"), ("h8", "k"), ("a8", "q")):
        out = F.when((frm == square) | (to == square), F.regexp_replace(out, lost, "")).otherwise(out)
    return out


def next_en_passant(board: Column, move: Column) -> Column:
    """The en passant target after a move: the square a pawn's double step
    crossed, else ``-``."""
    m = Move(board, move)
    crossed = F.concat(F.substring(move, 1, 1), ((m.sr + m.tr) / 2).cast("int").cast("string"))
    return F.when(m.is_pawn & (F.abs(m.dr) == 2) & (m.df == 0), crossed).otherwise(F.lit("-"))
