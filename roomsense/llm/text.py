"""Vectorised word splitting and hashing over Arrow text columns.

Everything here works on the UTF-8 bytes of a whole Arrow batch at once, so
that a task pays a few NumPy passes per byte and no Python call per word.
A null text counts as an empty one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PRIME, _PRIME_BASE = 2**31 - 1, 0x2545F491
_PRIME_INVERSE = pow(_PRIME_BASE, -1, _PRIME)


def lowered() -> np.ndarray:
    """Byte table that lower-cases A-Z and keeps all other bytes."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def spaced_words() -> np.ndarray:
    """True for bytes of words that only ASCII white space separates."""
    table = np.ones(256, dtype=bool)
    table[list(SPACES)] = False
    return table


def alphanumeric_words() -> np.ndarray:
    """True for ASCII letters and digits and for every byte of a non-ASCII character."""
    table = np.zeros(256, dtype=bool)
    table[48:58] = table[65:91] = table[97:123] = table[128:] = True
    return table


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and where each row starts in them (one entry more than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1 + column.offset)[column.offset:]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word (one entry more than rows)."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = word_bytes[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.concatenate(([False], inside[:-1]))
    before[edges] = False
    after = np.concatenate((inside[1:], [False]))
    after[edges - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values in which every bit depends on all others."""
    x = x + np.uint64((salt * _BASE + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=8)
def _prime_powers(base: int, bits: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    for i in range(bits):
        powers = np.concatenate((powers, powers * np.uint64(pow(base, 1 << i, _PRIME)) % np.uint64(_PRIME)))
    return powers


@lru_cache(maxsize=8)
def _byte_values(salt: int) -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64), salt)


class RangeHashes:
    """Hashes of arbitrary byte ranges of one buffer from two running sums.

    Equal strings hash equally wherever they stand and whichever task hashes
    them.  ``translate`` maps bytes first, for instance to lower case.  Sums
    modulo 2^64 alone would be equal for some long, regular strings whatever
    the multiplier, so a sum modulo a prime is mixed in.
    """

    def __init__(self, data: np.ndarray, translate: np.ndarray | None = None, salt: int = 0):
        bits = max(16, int(len(data)).bit_length())
        self.inverse, self.prime_inverse = _powers(_BASE_INVERSE, bits), _prime_powers(_PRIME_INVERSE, bits)
        values = _byte_values(salt)
        values = values if translate is None else values[translate]
        self.sums, self.prime_sums = np.zeros(len(data) + 1, np.uint64), np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _powers(_BASE, bits)[:len(data)], out=self.sums[1:])
        np.cumsum((values >> np.uint64(33))[data] * _prime_powers(_PRIME_BASE, bits)[:len(data)] % np.uint64(_PRIME), out=self.prime_sums[1:])

    def _hashes(self, sums: np.ndarray, prime_sums: np.ndarray, starts, widths, salt: int) -> np.ndarray:
        of_prime = prime_sums % np.uint64(_PRIME) * self.prime_inverse[starts] % np.uint64(_PRIME)
        return mixed(sums * self.inverse[starts] + widths + (of_prime << np.uint64(32)), salt)

    def windows(self, width: int, salt: int = 0) -> np.ndarray:
        """Hash of every run of ``width`` bytes."""
        starts = slice(0, max(len(self.sums) - width, 0))
        return self._hashes(self.sums[width:] - self.sums[:-width], self.prime_sums[width:] - self.prime_sums[:-width], starts, np.uint64(width), salt)

    def of(self, starts: np.ndarray, ends: np.ndarray, salt: int = 0) -> np.ndarray:
        return self._hashes(self.sums[ends] - self.sums[starts], self.prime_sums[ends] - self.prime_sums[starts], starts, (ends - starts).astype(np.uint64), salt)


def word_hashes(column: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every lower-cased word, and the index of each row's first word."""
    data, offsets = utf8(column)
    starts, ends, first = word_spans(data, offsets, word_bytes)
    return RangeHashes(data, lowered()).of(starts, ends), first


def bounded_batches(batches, column: str, max_bytes: int = 1 << 20):
    """Cut Arrow batches so that each holds at most ``max_bytes`` of text, or one longer row.

    The NumPy passes run several times faster while their arrays fit the cache.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        total, start = np.concatenate(([0], np.cumsum(lengths))), 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(total, total[start] + max_bytes, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
