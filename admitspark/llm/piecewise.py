"""Context-triggered piecewise hashes of texts, and their likeness.

A hash over the last nine bytes decides where a piece ends, so an edit moves
only the piece borders near it.  Each piece becomes one symbol of 12 bits.  The
block size doubles until at most 63 borders are left; the signatures for twice
and four times that size are kept too, so texts of different length stay
comparable.
Likeness is one minus the edit distance (insertions and deletions) over the
length of both signatures, at a block size they have in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from admitspark.llm.textbytes import BASE, BASE_INVERSE, BYTE_VALUES, mix64, powers, text_buffer
from admitspark.tasks import ship_with_tasks

WINDOW = 9
MOST_PIECES = 64
SIZES = 3                  # signatures kept, each for twice the block size of the one before
PIECE_BYTES = 1 << 18
COARSE_BITS = 18
DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", dtype=np.uint8)
VALUES = np.zeros(256, dtype=np.uint16)
VALUES[DIGITS] = np.arange(64)


def _least_levels(offsets: np.ndarray) -> np.ndarray:
    """The lowest border level that each text's signature could need."""
    return np.clip(np.log2(np.maximum(np.diff(offsets), 1) / MOST_PIECES).astype(np.int64) - 3, 1, 24)


def _borders(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text row, end, level, running hash) of possible piece ends.

    A level-n border serves every block size up to 2**n bytes.  Long texts
    keep only borders of levels that their signature could need.
    """
    size, least = np.diff(offsets), _least_levels(offsets)
    found = []
    total = 0
    back = powers(BASE_INVERSE, PIECE_BYTES + WINDOW)
    for a in range(0, len(data), PIECE_BYTES):
        before = min(a, WINDOW)
        part = BYTE_VALUES[data[a - before:a + PIECE_BYTES]]
        n = len(part) - before
        part *= powers(BASE, PIECE_BYTES + WINDOW)[:len(part)]
        running = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part, out=running[1:])
        recent = np.zeros(len(part), dtype=np.uint64)
        recent[WINDOW - 1:] = (running[WINDOW:] - running[:-WINDOW]) * back[:max(len(part) - WINDOW + 1, 0)]
        recent = (recent[before:] >> np.uint64(32)).astype(np.uint32)
        bounds = np.clip(offsets - a, 0, n)
        lowest = int(least[np.searchsorted(offsets, a, "right") - 1:np.searchsorted(offsets, a + n)].min())
        at = np.flatnonzero(recent & np.uint32((1 << lowest) - 1) == 0)
        recent = recent[at] | np.uint32(1 << 31)
        low = np.log2((recent & (~recent + np.uint32(1))).astype(np.float64)).astype(np.int64)
        row = np.repeat(np.arange(len(size)), np.diff(bounds))[at]
        kept = (low >= least[row]) & (at + a - offsets[row] >= WINDOW - 1) & (at + a + 1 < offsets[row + 1])
        sums = running[before + 1:] - running[before]
        scale = pow(BASE, a - before, 1 << 64)
        ends = np.concatenate([at[kept], offsets[(offsets > a) & (offsets <= a + n)] - a - 1])
        rows = np.concatenate([row[kept], np.full(len(ends) - kept.sum(), -1)])
        with np.errstate(over="ignore"):
            hashes = np.uint64(total) + sums[ends] * np.uint64(scale)
            total = int(np.uint64(total) + sums[-1] * np.uint64(scale))
        found.append((rows, ends + a + 1, np.concatenate([low[kept], np.full(len(ends) - kept.sum(), 64)]), hashes))
    return tuple(np.concatenate(x) for x in zip(*found))


def _symbols(start: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """12-bit symbol of the bytes between two running hashes; the same wherever they stand."""
    coarse = powers(pow(BASE_INVERSE, 1 << COARSE_BITS, 1 << 64), int(start.max() >> COARSE_BITS) + 2)[start >> COARSE_BITS]
    value = (last - first) * powers(BASE_INVERSE, 1 << COARSE_BITS)[start & ((1 << COARSE_BITS) - 1)] * coarse
    return (mix64(value) >> np.uint64(52)).astype(np.int64)


def fingerprints(texts: pa.Array) -> list[str]:
    """``level:pieces:pieces at twice the block size:at four times`` for each whole text; a null text is an empty one."""
    data, offsets = text_buffer(texts)
    if not len(data):
        return ["1" + ":" * SIZES] * len(texts)
    row, end, level, value = _borders(data, offsets)
    closing = row < 0
    at_end = dict(zip(end[closing].tolist(), value[closing].tolist()))
    at_end[0] = 0
    row, end, level, value = (x[~closing] for x in (row, end, level, value))
    order = np.lexsort((end, row))
    row, end, level, value = (x[order] for x in (row, end, level, value))
    cuts = np.searchsorted(row, np.arange(len(texts) + 1))
    counts = np.zeros((len(texts), 66), dtype=np.int64)
    np.add.at(counts, (row, level), 1)
    counts = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    least = _least_levels(offsets)
    fits = (counts < MOST_PIECES) & (np.arange(66) >= least[:, None])
    chosen = fits.argmax(axis=1)
    sides = []
    for more in range(SIZES):
        use = level >= (chosen + more)[row]
        filled = np.flatnonzero(np.diff(offsets) > 0)
        rows = np.concatenate([row[use], filled])
        ends = np.concatenate([end[use], offsets[filled + 1]])
        values = np.concatenate([value[use], np.array([at_end[x] for x in offsets[filled + 1].tolist()], dtype=np.uint64)])
        order = np.lexsort((ends, rows))
        rows, ends, values = rows[order], ends[order], values[order]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = rows[1:] != rows[:-1]
        starts, firsts = np.roll(ends, 1), np.roll(values, 1)
        starts[new] = offsets[rows[new]]
        firsts[new] = np.array([at_end[x] for x in offsets[rows[new]].tolist()], dtype=np.uint64)
        symbol = _symbols(starts, firsts, values)
        text = np.stack([DIGITS[symbol >> 6], DIGITS[symbol & 63]], axis=1).tobytes().decode()
        places = np.searchsorted(rows, np.arange(len(texts) + 1)) * 2
        sides.append([text[a:b] for a, b in zip(places[:-1].tolist(), places[1:].tolist())])
    return [":".join((str(n), *parts)) for n, *parts in zip(chosen.tolist(), *sides)]


def _common(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of each pair of symbol rows, 64 positions at a time."""
    row = np.full(len(first), ~np.uint64(0))
    for j in range(MOST_PIECES):
        equal = np.packbits(first == second[:, j, None], axis=1, bitorder="little").view("<u8")[:, 0]
        both = row & equal
        row = (row + both) | (row - both)
    return MOST_PIECES - np.bitwise_count(row).astype(np.int64)


def likenesses(first: list[str | None], second: list[str | None]) -> np.ndarray:
    """Likeness in [0, 1] of each pair of fingerprints; 0 without a common block size or for null."""
    out = np.zeros(len(first))
    a = np.full((len(first), MOST_PIECES), 0xFFFF, dtype=np.uint16)
    b = np.full((len(first), MOST_PIECES), 0xFFFE, dtype=np.uint16)
    size = np.zeros(len(first), dtype=np.int64)
    for i, (x, y) in enumerate(zip(first, second)):
        if x is None or y is None:
            continue
        if x == y:
            out[i] = 1.0
            continue
        (n, *p), (m, *q) = x.split(":"), y.split(":")
        gap = int(m) - int(n)
        if abs(gap) >= SIZES:
            continue
        sides = (p[max(gap, 0)], q[max(-gap, 0)])
        size[i] = (len(sides[0]) + len(sides[1])) // 2
        for table, side in zip((a, b), sides):
            raw = VALUES[np.frombuffer(side.encode(), dtype=np.uint8)]
            table[i, :len(raw) // 2] = raw[::2] << 6 | raw[1::2]
    some = np.flatnonzero(size)
    if len(some):
        out[some] = 2 * _common(a[some], b[some]) / size[some]
    return out


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of each whole text; equal texts have equal fingerprints, null counts as empty."""
    return F.arrow_udf(lambda texts: pa.array(fingerprints(texts), pa.string()), "string")(text)


def likeness(first: Column | str, second: Column | str) -> Column:
    """Likeness in [0, 1] of two fingerprints."""
    return F.arrow_udf(lambda a, b: pa.array(likenesses(a.to_pylist(), b.to_pylist())), "double")(first, second)


ship_with_tasks(__name__)
