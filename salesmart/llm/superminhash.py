"""SuperMinHash signatures of many sets at once (Ertl, 2017).

Every element walks through a random permutation of the signature's slots.  In step j it
offers the value j + r, with r uniform in [0, 1), to the j-th slot of its permutation, and a
slot keeps the least offer.  The ranks of one element are therefore correlated over the
slots, which lowers the variance of the similarity estimate for small sets.  A set stops
early: once each of its slots holds a value below j + 1, later steps can't change it.
"""

from __future__ import annotations

import numpy as np

from salesmart.llm.words import mix

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Elements whose permutations are held at once.
_BLOCK = 1 << 18


def signatures(elements: np.ndarray, first: np.ndarray, slots: int) -> np.ndarray:
    """One row of ``slots`` values per set; ``first[i]:first[i + 1]`` are the distinct hashes of set i.

    Equal values in a slot occur with the probability of the sets' Jaccard similarity.  An
    empty set has the same row of the largest value whatever its neighbours.
    """
    out = np.full((len(first) - 1, slots), _EMPTY)
    sizes = np.diff(first)
    start = 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(first, first[start] + _BLOCK, "right")) - 1)
        _fill(out[start:end], elements[first[start] : first[end]], sizes[start:end], slots)
        start = end
    return out


def _fill(out: np.ndarray, elements: np.ndarray, sizes: np.ndarray, slots: int) -> None:
    """Run the steps for some sets together, dropping each set once it is complete."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    flat = out.reshape(-1)
    order = None
    for step in range(slots):
        if not len(elements):
            return
        random = mix(elements + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        rank = random & np.uint64(0xFFFFFFFF)
        chosen = step + ((random >> np.uint64(32)) * np.uint64(slots - step) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = chosen
        else:
            row = np.arange(len(elements))
            slot = order[row, chosen].astype(np.int64)
            order[row, chosen] = order[:, step]
        np.minimum.at(flat, owner * slots + slot, np.uint64(step << 32) | rank)
        open_sets = out.max(axis=1) >= np.uint64((step + 1) << 32)
        going = open_sets[owner]
        if order is None:
            first_slot = chosen[going]
            order = np.tile(np.arange(slots, dtype=np.uint8), (len(first_slot), 1))
            order[np.arange(len(first_slot)), first_slot] = 0
        elif not going.all():
            order = order[going]
        elements, owner = elements[going], owner[going]


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` neighbouring slots; bands differ even if their values agree."""
    cut = signature.reshape(len(signature), -1, rows)
    found = np.broadcast_to(np.arange(cut.shape[1], dtype=np.uint64), cut.shape[:2]).copy()
    for k in range(rows):
        found = mix(found * np.uint64(0xD6E8FEB86659FD93) + cut[:, :, k])
    return found
