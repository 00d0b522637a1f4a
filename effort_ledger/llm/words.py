"""Fast word and word-window codes of one text, computed with numpy inside Spark tasks.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D). Every code is an
unsigned 64-bit value that depends on the content alone, so codes made in different tasks agree.
"""

from __future__ import annotations

import numpy as np

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_RADIX_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.RandomState(7).randint(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[_SPACES] = 0
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(direction: str, size: int) -> np.ndarray:
    """Powers 0 to size - 1 of the radix ("up") or of its inverse ("down"), modulo 2**64."""
    if len(_powers[direction]) < size:
        steps = np.full(max(size, 1 << 16), _RADIX if direction == "up" else _RADIX_INVERSE)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if len(table) > 1 << 22:  # a very long text: do not keep its table
            return table[:size]
        _powers[direction] = table
    return _powers[direction][:size]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole code (the splitmix64 finaliser)."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are white space."""
    return _SPACES[data]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Offsets of the first byte of each word of a text given as an array of bytes."""
    inside = ~_SPACES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    return np.flatnonzero(first)


def word_codes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One code per word; equal words have equal codes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    values = _BYTE_VALUES[data] * _power("up", len(data))
    return mix(np.add.reduceat(values, starts) * _power("down", len(data))[starts])


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """One code per run of ``size`` consecutive words; fewer words give an empty array."""
    count = len(codes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power("up", len(codes)), out=sums[1:])
    return mix((sums[size:] - sums[:count]) * _power("down", count))


def covered(flags: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` words lie in a flagged window; ``flags`` has one entry per window."""
    change = np.zeros(length + 1, np.int64)
    change[: len(flags)] += flags
    change[size : size + len(flags)] -= flags
    return np.cumsum(change[:length]) > 0
