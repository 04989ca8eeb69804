"""64-bit hashes of byte ranges, computed for many ranges at once with numpy."""

from __future__ import annotations

import numpy as np

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = np.ones(1, U64), np.ones(1, U64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=U64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for exponents below ``n``; longer tables are kept."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        steps = np.full((2, size), [[BASE], [pow(BASE, -1, 1 << 64)]], dtype=U64)
        steps[:, 0] = 1
        np.multiply.accumulate(steps, axis=1, out=steps)
        if size > 1 << 22:  # one very long text must not hold memory for good
            return steps[0], steps[1]
        _powers = steps[0], steps[1]
    return _powers


class RangeHash:
    """Hashes of any ranges of one byte array, each in constant time.

    Equal byte strings have equal hashes wherever they stand. Prefix sums of
    ``code(byte) * base**position`` give a range by subtraction, and a factor of
    ``base**-start`` makes the result independent of the position.
    """

    def __init__(self, data: np.ndarray):
        power, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum(_BYTE_CODES[data] * power[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self._sums[stop] - self._sums[start]) * self._inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all windows of ``width`` bytes, by their start."""
        n = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n])
