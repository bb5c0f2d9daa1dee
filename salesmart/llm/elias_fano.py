"""Elias-Fano coding of a rising sequence of numbers, close to the least space possible.

For n numbers up to u, the low bits (about log2(u / n) of each) are stored as they are.  The
high parts are a bit string with a one for each number after as many zeros as its high part
says, so the i-th number is found by selecting the i-th one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Ones between two entries of the table that shortens a search.
_SAMPLE = 256


@dataclass
class EliasFano:
    n: int
    low_bits: int
    low: bytes
    high: bytes

    def __post_init__(self):
        # Ones before every _SAMPLE bytes of the high bits.
        held = np.frombuffer(self.high, np.uint8)
        ones = np.bitwise_count(held).astype(np.int64)
        self._before = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(held), _SAMPLE)))])

    @staticmethod
    def encode(numbers: np.ndarray) -> EliasFano:
        """Code numbers >= 0 that never fall."""
        n = len(numbers)
        low_bits = max(0, int(numbers[-1]) // n).bit_length() - 1 if n and numbers[-1] >= n else 0
        shifts = np.arange(low_bits)
        low = np.packbits(((numbers[:, None] >> shifts) & 1).astype(np.uint8), bitorder="little")
        ones = (numbers >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 1, np.uint8)
        high[ones] = 1
        return EliasFano(n, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes())

    def _low(self, i: int, count: int) -> np.ndarray:
        start = i * self.low_bits
        held = np.frombuffer(self.low, np.uint8)[start // 8 : (start + count * self.low_bits + 7) // 8]
        bits = np.unpackbits(held, bitorder="little")[start % 8 :][: count * self.low_bits]
        return bits.reshape(count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th number, read from the bytes around it alone."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = int(np.searchsorted(self._before, i, "right")) - 1
        held = np.frombuffer(self.high, np.uint8)[block * _SAMPLE : (block + 1) * _SAMPLE]
        place = np.flatnonzero(np.unpackbits(held, bitorder="little"))[i - self._before[block]] + block * _SAMPLE * 8
        return int((place - i) << self.low_bits | self._low(i, 1)[0])

    def decode(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return (ones - np.arange(self.n)) << self.low_bits | self._low(0, self.n)
