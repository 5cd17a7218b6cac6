"""Document fingerprints that can be subtracted (invertible Bloom lookup).

A text's pieces are its paragraphs, cut behind sentence and clause marks. Each
piece's digest is added to three cells of a table. Where two tables are
subtracted, what both texts hold cancels out; a cell left with one digest gives
it away, and taking that out of its other cells frees more (peeling). If cells
are left over, the pair is tried again with a larger table.

All of it is DataFrame expressions within the pair's row: nothing is dealt or
sorted across rows. Long texts are compared in parts, by the digests' hashes,
with a small table for each, so the work grows with the number of pieces.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 12           # of a stored fingerprint
STEPS = 5            # of peeling
SIZES = (1.6, 4.0)   # cells for each piece of both texts, by attempt
PART = 8             # pieces of both texts that share a table, on average
SPARE = 2            # cells more for each third of a table


def pieces(text: Column) -> Column:
    """The distinct digests of a text's pieces. A null text has none."""
    parts = F.split(F.coalesce(text, F.lit("")), r"(?<=[.,;:!?])\s+|\s*\n\s*")
    return F.array_distinct(F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.hash(p)))


def _cell(piece: Column, table: int, size: Column) -> Column:
    return F.pmod(F.hash(piece, F.lit(table)), size) * 3 + table


def fingerprint(digests: Column) -> Column:
    """A table of fixed size as text: for each cell its count and the xor of
    its digests. Equal texts have equal fingerprints."""
    third = F.lit(CELLS // 3)
    placed = F.transform(digests, lambda p: F.struct(p.alias("p"), *(_cell(p, t, third).alias(f"c{t}") for t in range(3))))
    cell = lambda all_, i: F.aggregate(
        F.filter(all_, lambda x: (x["c0"] == i) | (x["c1"] == i) | (x["c2"] == i)),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("p")),
        lambda all_, x: F.struct((all_["n"] + 1).alias("n"), all_["p"].bitwiseXOR(x["p"]).alias("p")),
        lambda all_: F.concat(all_["n"].cast("string"), F.lit(":"), F.hex(all_["p"].cast("long").bitwiseAND(0xFFFFFFFF))))
    # The array around the placed digests lets all cells share them.
    return F.get(F.transform(F.array(placed), lambda all_: F.array_join(
        F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda i: cell(all_, i)), "-")), F.lit(0))


def _entry(digest: Column) -> Column:
    """What a digest adds to a cell: itself above a check of it, as one long."""
    return F.shiftleft(digest.cast("long"), 32).bitwiseOR(F.hash(digest, F.lit(9)).cast("long").bitwiseAND(0xFFFFFFFF))


def _digest(cell: Column) -> Column:
    return F.shiftright(cell, 32).cast("int")


def _placed(digest: Column, entry: Column, third: int) -> Column:
    """An entry with its three cells, as the bits of a long."""
    bits = (F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(digest, F.lit(t)), F.lit(third)) + t * third)
            for t in range(3))
    return F.struct(entry.alias("entry"), functools.reduce(Column.bitwiseOR, bits).alias("at"))


def _flip(cells: Column, placed: Column) -> Column:
    """Adds an entry to its cells, or takes it out of them."""
    return F.transform(cells, lambda cell, i: F.when(F.getbit(placed["at"], i) == 1, cell.bitwiseXOR(placed["entry"])).otherwise(cell))


def _peeled(digests: Column, per_piece: float) -> Column:
    """The number of digests that a table of the given ones gives away, where
    those given twice cancel out; null if some can't be recovered."""
    third = math.ceil(PART * per_piece / 3) + SPARE
    cells = F.aggregate(F.transform(digests, lambda d: _placed(d, _entry(d), third)),
                        F.array_repeat(F.lit(0).cast("long"), 3 * third), _flip)

    def step(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.filter(state["cells"], lambda cell: (cell != 0) & (_entry(_digest(cell)) == cell)))
        return F.aggregate(F.transform(single, lambda cell: _placed(_digest(cell), cell, third)), state, lambda left, x: F.struct(
            _flip(left["cells"], x).alias("cells"), (left["found"] + 1).alias("found")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)),
                       F.struct(cells.alias("cells"), F.lit(0).cast("long").alias("found")), step,
                       lambda end: F.when(~F.exists(end["cells"], lambda cell: cell != 0), end["found"]))


def differences(left: Column, right: Column) -> Column:
    """The number of digests that only one side holds, by the difference of
    both sides' tables; null if even the larger tables can't be peeled.

    The digests come sorted by part, and a part is peeled when the next begins.
    """
    parts = F.ceil((F.size(left) + F.size(right) + 1) / PART).cast("int")
    dealt = F.transform(F.concat(left, right), lambda d: F.struct(F.pmod(F.hash(d, F.lit(3)), parts).alias("part"), d.alias("d")))

    def apart(state: Column) -> Column:
        return state["apart"] + F.coalesce(*(_peeled(state["digests"], per_piece) for per_piece in SIZES))

    def add(state: Column, x: Column) -> Column:
        part = lambda digests, apart: F.struct(x["part"].alias("part"), digests.alias("digests"), apart.alias("apart"))
        return F.when(state["part"] == x["part"], part(F.concat(state["digests"], F.array(x["d"])), state["apart"])).otherwise(
            part(F.array(x["d"]), apart(state)))

    start = F.struct(F.lit(0).alias("part"), F.array().cast("array<int>").alias("digests"), F.lit(0).cast("long").alias("apart"))
    return F.aggregate(F.sort_array(dealt), start, add, apart)


def likeness(pairs: DataFrame, key: str) -> DataFrame:
    """``key``, ``pair`` and ``likeness``: shared pieces over all pieces of
    both texts, from 0 to 1; two texts without pieces are alike. ``pairs`` has
    the array ``pairs`` of structs (pair, left, right). Pairs with a null key
    are left out.

    A pair that can't be peeled is tried again with larger tables, and then
    compared by its digests themselves.
    """
    left, right = F.col("p.left"), F.col("p.right")
    apart = F.coalesce(differences(left, right), (F.size(F.array_except(left, right)) + F.size(F.array_except(right, left))).cast("long"))
    both = F.col("both")
    return (pairs.where(F.col(key).isNotNull()).select(key, F.explode_outer("pairs").alias("p")).where("p is not null")
            .select(key, "p.pair", (F.size(left) + F.size(right)).alias("both"), apart.alias("apart"))
            .select(key, "pair", F.when(both == 0, 1.0).otherwise((both - F.col("apart")) / (both + F.col("apart"))).alias("likeness")))
