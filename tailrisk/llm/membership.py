"""A set of hashes as a bitmap that every task can hold.

The bitmap has at most ``2 ** MAX_BITS`` bits (64 MB), however many hashes
there are. It never misses a member; it also says yes to some others, the more
the fuller it is. Use it to leave out rows early, not to decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 29
_SLICES = 6  # the bitmap is built in 2 ** 6 slices


def broadcast_members(hashes: DataFrame) -> Broadcast:
    """The bitmap of a DataFrame whose only column is a long hash."""
    (column,) = hashes.columns
    bits = min(MAX_BITS, max(16, math.ceil(math.log2(16 * hashes.count() + 1))))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            places = np.array(batch.column(0)).astype(np.uint64) >> np.uint64(64 - bits)
            numbers = places >> np.uint64(bits - _SLICES)
            for number in np.unique(numbers):
                marked = slices.setdefault(int(number), np.zeros(1 << (bits - _SLICES), dtype=bool))
                marked[places[numbers == number] & np.uint64(len(marked) - 1)] = True
        for number, marked in slices.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()),
                                              "bits": pa.array([np.packbits(marked).tobytes()], pa.binary())})

    parts = (hashes.repartition(F.shiftrightunsigned(column, 64 - _SLICES))
             .mapInArrow(mark, "slice int, bits binary").collect())
    bitmap = np.zeros((1 << _SLICES, 1 << (bits - _SLICES - 3)), dtype=np.uint8)
    for part in parts:
        bitmap[part["slice"]] |= np.frombuffer(part["bits"], dtype=np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))


def may_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = hashes.astype(np.uint64) >> np.uint64(64 - int(math.log2(len(bitmap))) - 3)
    return (bitmap[places >> np.uint64(3)] >> (7 - (places & np.uint64(7))).astype(np.uint8)) & 1 == 1
