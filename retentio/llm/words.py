"""Hashes of word sequences, computed for a whole text at once with numpy.

A text is its words joined by single spaces, as bytes.  Prefix sums of the
bytes times the powers of an odd number, modulo 2**64, give the hash of any
range of words by one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once.
TEXT = 4_000_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << max(16, int(n).bit_length())
        with np.errstate(over="ignore"):
            _powers = tuple(
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, x, np.uint64)]))
                for x in (_BASE, _INVERSE))
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (the finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for a text's hashes several times faster than ``np.unique``."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def slices(batch: pa.RecordBatch, texts: pa.Array) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """The batch in parts with up to about :data:`TEXT` bytes of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(ends):
        last = max(at + 1, int(np.searchsorted(ends, TEXT + (ends[at - 1] if at else 0), "right")))
        yield batch.slice(at, last - at), texts.slice(at, last - at).to_pylist()
        at = last


class HashedWords:
    """The words of ``data``, split at ASCII white space."""

    def __init__(self, data: bytes):
        self.joined = b" ".join(data.split())
        codes = np.frombuffer(self.joined, np.uint8)
        spaces = np.flatnonzero(codes == 32)
        self.starts = np.concatenate([[0], spaces + 1]) if len(codes) else np.empty(0, np.int64)
        self.ends = np.concatenate([spaces, [len(codes)]]) if len(codes) else np.empty(0, np.int64)
        powers, self._inverse = _power_tables(len(codes) + 1)
        with np.errstate(over="ignore"):
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * powers[: len(codes)])])

    def __len__(self) -> int:
        return len(self.starts)

    def runs(self, n: int) -> np.ndarray:
        """The hash of every run of ``n`` words, by its first word."""
        if len(self) < n:
            return np.empty(0, np.uint64)
        first, last = self.starts[: len(self) - n + 1], self.ends[n - 1 :]
        with np.errstate(over="ignore"):
            return mixed((self._sums[last] - self._sums[first]) * self._inverse[first] + (last - first).astype(np.uint64))
