"""Words of many texts at once, as numpy arrays over an Arrow string column.

A word is a run of characters other than space and the controls tab to carriage
return.  Words get 64-bit hashes that depend on their bytes alone, so equal words have
equal hashes on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; one longer text is taken alone.
CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: ASCII characters other than letters and digits, which end a word where ``letters`` is asked for.
_IS_MARK = _IS_SPACE | ((_BYTES < 128) & ~np.array([chr(b).isalnum() for b in _BYTES]))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (the finaliser of splitmix64)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunHasher:
    """Hashes of any run of a sequence of 64-bit values, from running sums.

    A run's hash is the sum of value * base**offset modulo 2**64, then mixed; it does
    not depend on where the run lies.
    """

    def __init__(self, base: int):
        self.base = base
        self._up = self._down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            inverse = pow(self.base, -1, 1 << 64)
            for name, factor in (("_up", self.base), ("_down", inverse)):
                powers = np.full(n, factor, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))
        return self._up, self._down

    def runs(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of values[start:end] for each pair of starts and ends."""
        up, down = self._powers(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts])


_letters = RunHasher(0x9E3779B97F4A7C15)
_sequence = RunHasher(0xD6E8FEB86659FD93)
_VALUES = mix(_BYTES.astype(np.uint64) + np.uint64(1))
_LOWER_VALUES = _VALUES[_LOWER]


@dataclass
class Words:
    """Words of a slice of texts in reading order.

    ``first[i]:first[i + 1]`` are the words of text i; ``starts``, ``ends`` and
    ``text_starts`` are byte offsets into ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray
    prefixes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` words inside one text."""
        starts = run_starts(self.first, length)
        return starts, run_hashes(self.hashes, starts, length)


def run_starts(first: np.ndarray, length: int) -> np.ndarray:
    """First word of every run of ``length`` words that stays inside one text."""
    room = np.maximum(np.diff(first) - length + 1, 0)
    ends = np.cumsum(room)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[:-1] - (ends - room), room)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return _sequence.runs(hashes, starts, starts + length)


def words_of(texts: pa.Array, *, lower: bool = False, letters: bool = False, prefixes: tuple[int, ...] = ()) -> Words:
    """Words of all texts; a NULL text has none.

    ``lower`` hashes A-Z as a-z.  ``letters`` also ends words at ASCII punctuation.
    ``prefixes`` adds a hash of each word's first so many bytes, a row per length; shorter
    words have 0 there.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~(_IS_MARK if letters else _IS_SPACE)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]
    starts = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = offsets[1:] - 1
    last = last[last >= 0]
    ends[last] = inside[last]
    ends = np.flatnonzero(ends) + 1
    stops = np.stack([ends, *(np.minimum(starts + n, ends) for n in prefixes)])
    hashes = _letters.runs((_LOWER_VALUES if lower else _VALUES)[data], starts, stops)
    for row, n in zip(hashes[1:], prefixes, strict=True):
        row[:] = np.where(ends - starts > n, mix(row + np.uint64(n)), 0)
    return Words(data, starts, ends, hashes[0], np.searchsorted(starts, offsets), offsets[:-1], hashes[1:])


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, in slices of about ``size`` bytes of text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's runs of ``length`` words, and where each text's begin.

    A text with fewer words has its whole sequence as its only shingle; one without words
    has none.
    """
    starts, runs = words.runs(length)
    first = np.searchsorted(starts, words.first)
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    whole = _sequence.runs(words.hashes, words.first[short], words.first[short + 1])
    sets = [np.unique(runs[a:b]) for a, b in zip(first, first[1:], strict=False)]
    for i, h in zip(short, whole, strict=True):
        sets[i] = h.reshape(1)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([np.empty(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum(sizes)])
