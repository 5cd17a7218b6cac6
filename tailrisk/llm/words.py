"""Word hashes of many texts at once, for use inside Arrow tasks.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Those six bytes never occur inside a
longer UTF-8 character, so the texts are cut as bytes and never decoded. Every word
gets a 64-bit hash that depends on its bytes alone, so tasks agree on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    z = values.astype(np.uint64) + _STEP
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


_BYTE_CODE = mix(np.arange(256, dtype=np.uint64))


def text_batches(batches: Iterator[pa.RecordBatch], column: str,
                 limit: int = 2 * PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches whose texts total at most ``limit`` bytes (or
    hold one longer text), each with its texts as UTF-8 bytes (null: empty)."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        sizes = np.array(pc.binary_length(texts).fill_null(0), dtype=np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start] - sizes[start]
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            part = batch.slice(start, stop - start)
            values = texts.slice(start, stop - start).cast(pa.binary()).to_pylist()
            yield part, [value or b"" for value in values]
            start = stop


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``PIECE_BYTES`` that end behind white space."""
    start = 0
    while start < len(data):
        stop = start + PIECE_BYTES
        while stop < len(data):
            gap = np.flatnonzero(_IS_SPACE[data[stop:stop + PIECE_BYTES]])
            if len(gap):
                stop += int(gap[0]) + 1
                break
            stop += PIECE_BYTES
        yield start, min(stop, len(data))
        start = stop


def hash_words(texts: list[bytes], lower: bool = True, stem: int | None = None) -> tuple[np.ndarray, ...]:
    """All words of the texts in order: their hashes, and the first word of
    each text (one more entry at the end), then the words' first and last
    byte positions in ``b"\\n".join(texts)``. With ``stem``, only that many
    first bytes of a word count for its hash."""
    data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    hashes, firsts, lasts = [], [], []
    for start, stop in _pieces(data):
        piece = data[start:stop]
        inside = ~_IS_SPACE[piece]
        edges = np.diff(np.concatenate(([False], inside, [False])).astype(np.int8))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        if not len(first):
            continue
        lengths = last - first
        codes = _BYTE_CODE[_LOWER[piece[inside]] if lower else piece[inside]]
        offsets = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        place = np.arange(len(codes)) - np.repeat(offsets, lengths)
        if stem:
            codes[place >= stem] = 0
        powers = np.cumprod(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
        hashes.append(mix(np.add.reduceat(codes * powers[place], offsets)))
        firsts.append(first + start)
        lasts.append(last + start)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, dtype=kind)
    first, last = join(firsts, np.int64), join(lasts, np.int64)
    text_ends = np.cumsum([len(text) + 1 for text in texts]) if texts else np.zeros(0, np.int64)
    bounds = np.concatenate(([0], np.searchsorted(first, text_ends)))
    return join(hashes, np.uint64), bounds, first, last


def window_hashes(hashes: np.ndarray, size: int, step: int = int(_STEP)) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words, by its first word.
    Runs over the border between two texts are included; callers drop them."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for place in range(size):
        total = total * np.uint64(step) + hashes[place:place + count]
    return mix(total)
