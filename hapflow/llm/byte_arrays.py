"""NumPy helpers for texts laid end to end as UTF-8 bytes.

Batches of rows are cut into chunks of bounded size, so the memory that a task
needs follows the longest single text and not the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def encode(texts: Sequence[str | None]) -> list[bytes]:
    """UTF-8 bytes of every text; null gives no bytes."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]


def chunks(texts: Sequence[bytes], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of ``texts`` with at most ``limit`` bytes each, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def join_padded(texts: Sequence[bytes], pad: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All texts with ``pad`` after each, as bytes, and where each text starts."""
    data = np.frombuffer(pad.join(texts) + pad, dtype=np.uint8)
    lengths = np.fromiter((len(t) + len(pad) for t in texts), dtype=np.int64, count=len(texts))
    return data, np.cumsum(lengths) - lengths


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection, applied in place)."""
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class RangeHash:
    """64-bit hashes of any byte ranges of one array, each in constant time.

    The hash of a range is a polynomial in random byte codes modulo 2**64, made
    independent of the range's position by the inverse of the base.
    """

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, seed: int = 1):
        codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D * seed & _MASK))
        ups, self._downs = self._power_table(len(data) + 1, seed)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes[data] * ups[: len(data)], out=self._sums[1:])

    @classmethod
    def _power_table(cls, n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of the base and of its inverse, kept for the next array."""
        if seed not in cls._powers or len(cls._powers[seed][0]) < n:
            base = (_BASE * (2 * seed + 1)) & _MASK
            tables = []
            for b in (base, pow(base, -1, 1 << 64)):
                table = np.full(max(n, 1 << 16), b, dtype=np.uint64)
                table[0] = 1
                tables.append(np.multiply.accumulate(table))
            cls._powers = {**cls._powers, seed: (tables[0], tables[1])}
        return cls._powers[seed]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the ranges ``[start, end)``."""
        return mix((self._sums[ends] - self._sums[starts]) * self._downs[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all ranges of ``width`` bytes, in order of their start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._downs[:n])
