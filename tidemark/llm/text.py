"""Words of whole texts as hashes, computed on Arrow buffers with numpy.

A word is a run of bytes other than space and the control characters tab to
carriage return; ``A`` to ``Z`` count as lower case.  Batches are cut into
pieces of about ``PIECE_BYTES`` so that a task's memory does not depend on how
many rows Spark puts into a batch; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * PIECE_BYTES), base, dtype=np.uint64)
        have[0] = 1
        have = np.cumprod(have)
        if len(have) <= 4 * PIECE_BYTES:
            _powers[base] = have
    return have[:n]


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def pieces(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose texts hold about ``PIECE_BYTES`` each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes.astype(np.int64)) // PIECE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def word_bounds(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last-plus-one byte of every word, and each text's first word."""
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)),
              out=total[1:])
    return mix((total[ends] - total[starts]) * _powers_of(_UNBASE, len(data))[starts])


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every lower-cased word, and each text's first word in that list."""
    data, at = buffers(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    starts, ends, words = word_bounds(data, at)
    return word_hashes(LOWER[data], starts, ends), words


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct word shingles as sorted hashes.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    hashes, words = hashed_words(texts)
    step = np.uint64(_BASE)
    rolled = hashes.copy()
    for k in range(1, size):
        rolled = rolled[:-1] * step + hashes[k:] if len(rolled) > 1 else rolled[:0]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(words[:-1].tolist(), words[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(rolled[a:b - size + 1]))
        elif b > a:
            short = np.uint64(b - a)
            for h in hashes[a:b].reshape(-1, 1):
                short = mix(h + short * step)[0]
            sets.append(np.array([short], dtype=np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
