"""Word and shingle hashes of a text as numpy arrays.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
# A random 64-bit value per byte, upper-case ASCII letters sharing the lower-case value.
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_IS_BREAK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_PLACE_VALUE = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 6364136223846793005
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers modulo 2**64, kept for later texts."""
    if len(_powers[base]) < count:
        steps = np.full(2 * count, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:count]


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of the text, in order; empty for null or blank text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_BREAK[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    # Sums of byte value times a power of the base up to each byte: a word's hash is the
    # difference of two sums, brought back to the word's own start.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data))[starts])


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words, from the words' hashes; empty for a shorter text."""
    count = len(words) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers_of(_BASE, len(words)), out=sums[1:])
    return _mix((sums[size:] - sums[:-size]) * _powers_of(_INVERSE, len(words))[:count])


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles.

    A text of one to four words is one shingle, a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(len(words), SHINGLE_WORDS)
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for place in range(size):
        total += words[place : place + count] * _PLACE_VALUE[place]
    return np.unique(_mix(total))
