"""SuperMinHash signatures of shingle sets.

Every element ranks all slots by a random permutation of its own; a slot keeps
the smallest (rank, random) pair over the set.  Since each element hits each
slot exactly once, the slots of one signature are negatively correlated and
estimate similarity with less variance than independent minima.  Ranks are
dealt level by level: once every slot of a set is filled, later ranks cannot
win and the set stops early.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.text import mix

SLOT_BITS = 9
SLOTS = 1 << SLOT_BITS
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


class _Permutations:
    """A keyed permutation of the slots for each element, evaluated at one rank."""

    def __init__(self, elements: np.ndarray):
        keys = mix(elements + np.uint64(0x2545F4914F6CDD1D))
        mask = np.uint64(SLOTS - 1)
        self.keys = [((keys >> np.uint64(SLOT_BITS * i)) & mask).astype(np.uint32)
                     for i in range(6)]

    def keep(self, mask: np.ndarray) -> None:
        self.keys = [k[mask] for k in self.keys]

    def slot(self, rank: int) -> np.ndarray:
        low = np.uint32(SLOTS - 1)
        x = (self.keys[0] + np.uint32(rank)) & low
        for i, shift in ((1, 5), (3, 4), (5, 5)):
            x = (x * (self.keys[i] | np.uint32(1))) & low
            x ^= x >> np.uint32(shift)
            if i < 5:
                x = (x + self.keys[i + 1]) & low
        return x


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SLOTS`` values for each set; an empty set keeps the largest value."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    out = np.full(len(sets) * SLOTS, _EMPTY, dtype=np.uint64)
    if not sizes.sum():
        return out.reshape(len(sets), SLOTS)
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = _Permutations(elements)
    open_sets = np.flatnonzero(sizes)
    for rank in range(SLOTS):
        # 9 bits of rank, then 55 random bits that depend on element and rank.
        value = mix(elements ^ np.uint64((rank + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        value = (value >> np.uint64(SLOT_BITS)) | np.uint64(rank << (64 - SLOT_BITS))
        np.minimum.at(out, owner * SLOTS + order.slot(rank), value)
        filled = (out.reshape(-1, SLOTS)[open_sets] != _EMPTY).all(axis=1)
        if filled.any():
            done = np.zeros(len(sets), dtype=bool)
            done[open_sets[filled]] = True
            going = ~done[owner]
            open_sets, elements, owner = open_sets[~filled], elements[going], owner[going]
            order.keep(going)
            if not len(open_sets):
                break
    return out.reshape(len(sets), SLOTS)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` neighbouring slots; the band's number counts."""
    bands = signature.reshape(len(signature), -1, rows)
    key = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(rows):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return key


def sketch(signature: np.ndarray) -> np.ndarray:
    """Two bits of every slot: the slots' first bits in 64-bit words, then their second bits."""
    mixed = mix(signature)
    planes = [np.packbits((mixed >> np.uint64(i) & np.uint64(1)).astype(np.uint8), axis=1)
              for i in range(2)]
    return np.concatenate(planes, axis=1).view(np.int64)
