"""Split many texts into parts, handle each distinct part once, and put results together.

Texts repeat their words, so an encoder that treats parts alike wherever they stand needs to
see only the distinct ones.  Parts are compared as strings by Arrow, not by hash.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text whose distinct parts are found together.
PARTS_BYTES = 8 << 20
#: Parts that are given to an encoder at once; what it returns takes far more room than the ids in it.
CALL_PARTS = 4096
#: Bytes of parts and codes that an encoder remembers.
KNOWN_BYTES = 24 << 20


@dataclass
class Ragged:
    """Lists of values laid end to end; ``first[i]:first[i + 1]`` are those of list i."""

    values: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(lists: list, dtype: np.dtype) -> Ragged:
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        values = np.fromiter((x for one in lists for x in one), dtype, int(sizes.sum()))
        return Ragged(values, np.concatenate([[0], np.cumsum(sizes)]))

    def take(self, rows: np.ndarray) -> Ragged:
        """The lists of the given rows, in that order."""
        sizes = np.diff(self.first)[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[:-1][rows] - (ends - sizes), sizes)
        return Ragged(self.values[at], np.concatenate([[0], ends]))

    def joined(self, first: np.ndarray) -> Ragged:
        """Neighbouring lists put together: ``first[i]:first[i + 1]`` become list i."""
        return Ragged(self.values, self.first[first])


class PartEncoder:
    """Encodes distinct parts and remembers what it has encoded, up to ``known_bytes``.

    ``encode`` turns a list of strings into one list of ids for each, or into the bytes of those ids.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int] | bytes]], typecode: str, known_bytes: int = KNOWN_BYTES):
        self.encode, self.typecode, self.known_bytes = encode, typecode, known_bytes
        self.known: dict[str, bytes] = {}
        self.held = 0

    def __call__(self, parts: list[str]) -> Ragged:
        if self.held > self.known_bytes:
            self.known, self.held = {}, 0
        new = [p for p in parts if p not in self.known]
        calls = (new[k : k + CALL_PARTS] for k in range(0, len(new), CALL_PARTS))
        ids = [array(self.typecode, x).tobytes() for call in calls for x in self.encode(call)]
        self.known.update(zip(new, ids, strict=True))
        self.held += sum(map(len, new)) + sum(map(len, ids))
        found = [self.known[p] for p in parts]
        values = np.frombuffer(b"".join(found), self.typecode)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // values.itemsize
        return Ragged(values, np.concatenate([[0], np.cumsum(sizes)]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins and the last ends."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def encode_parts(
    texts: pa.Array, cuts: Callable[[np.ndarray], np.ndarray], encode: PartEncoder
) -> Ragged:
    """Encode each text as its parts' codes in a row.

    ``cuts`` marks the bytes that begin a part, besides the first of each text, and must
    mark ASCII characters only.  It gets the bytes with a line break after each text.
    """
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    ended = np.insert(data, offsets[1:], 10)
    starts = offsets[:-1] + np.arange(len(sizes))
    marked = cuts(ended)
    marked[starts + sizes] = False
    marked[starts[sizes > 0]] = True
    at = np.flatnonzero(marked)
    first = np.searchsorted(at, np.append(starts, len(ended)))
    begin = at - (np.searchsorted(starts, at, "right") - 1)
    bounds = np.append(begin, len(data)).astype(np.int64)
    parts = pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
    coded = parts.dictionary_encode()
    return encode(coded.dictionary.to_pylist()).take(coded.indices.to_numpy()).joined(first)
