"""Vectorised word and byte handling over the UTF-8 buffers of Arrow text columns.

Texts are worked on where Arrow holds them, as one byte buffer with offsets,
in pieces of bounded size, so a very long text needs no more memory than
many short ones beyond its own bytes.

A word is a run of digits, letters and non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from admitspark.tasks import ship_with_tasks

PIECE_BYTES = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x5851F42D4C957F2D              # odd, so it has an inverse modulo 2**64
BASE_INVERSE = pow(BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def _fold_table() -> np.ndarray:
    """Byte -> folded byte; 0 marks bytes outside words."""
    table = np.zeros(256, dtype=np.uint8)
    table[48:58] = np.arange(48, 58)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


FOLD = _fold_table()


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    z = values + MIX
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


BYTE_VALUES = mix64(np.arange(256, dtype=np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the life of the worker."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1024), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known[:n]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of an Arrow text column; a null text has no bytes."""
    if pa.types.is_dictionary(texts.type):
        texts = texts.dictionary_decode()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    width = np.int64 if wide else np.int32
    bounds = np.frombuffer(offsets, dtype=width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    content = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return content[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_pieces(data: np.ndarray, offsets: np.ndarray, piece: int = PIECE_BYTES,
                fold: np.ndarray = FOLD) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (start, folded bytes, word starts, word ends) for pieces cut between words.

    ``start`` is the piece's place in ``data``; word bounds count from there.
    A word never runs from one text into the next.  ``fold`` says which bytes
    are in words, and what they count as.
    """
    at, total = 0, len(data)
    while at < total:
        end = min(at + piece, total)
        while end < total:              # move the cut to the next gap between words
            ahead = fold[data[end:end + 4096]]
            first = int(np.searchsorted(offsets, end))
            stop = int(offsets[first]) - end if first < len(offsets) else total - end
            gap = np.flatnonzero(ahead == 0)
            step = min(int(gap[0]) if len(gap) else len(ahead), stop)
            end += step
            if len(gap) and step == gap[0] or step == stop:
                break
        folded = fold[data[at:end]]
        inside = folded != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        cuts = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end)] - at
        cuts = cuts[(cuts > 0) & (cuts < end - at)]
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        yield at, folded, np.flatnonzero(begins), np.flatnonzero(ends) + 1
        at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and per text the place of its first word.

    The second array has one more entry than there are texts, like offsets.
    """
    hashes, places = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for at, folded, starts, ends in word_pieces(data, offsets):
        if not len(starts):
            continue
        sums = np.empty(len(folded) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(BYTE_VALUES[folded] * powers(BASE, len(folded)), out=sums[1:])
        hashes.append(mix64((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(folded))[starts]))
        places.append(starts + at)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets).astype(np.int64)


def row_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most ``limit`` units, or one row if it alone is larger."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        last = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        last = min(max(last, row + 1), rows)
        yield row, last
        row = last


ship_with_tasks(__name__)
