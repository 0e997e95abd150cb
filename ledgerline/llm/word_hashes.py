"""64-bit hashes of all words of many texts, computed on whole byte arrays.

A word's hash is a polynomial over its values modulo 2**64. Running sums give
the hash of every word of a buffer at once, without a Python step for each
word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes hashed at once; longer texts are cut after a separator.
SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
#: The inverse of BASE modulo 2**64.
BASE_INVERSE = pow(BASE, -1, 1 << 64)

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")

_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(sign: int, size: int) -> np.ndarray:
    if len(_powers[sign]) < size:
        factors = np.full(max(size, SLICE_BYTES + SLICE_BYTES // 4), BASE if sign > 0 else BASE_INVERSE, np.uint64)
        factors[0] = 1
        _powers[sign] = np.cumprod(factors)
    return _powers[sign]


class SpanHasher:
    """Hashes of any spans of an array of 64-bit values."""

    def __init__(self, values: np.ndarray) -> None:
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(1, len(values) + 1)[: len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _power(-1, len(self.sums))[starts])


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


BYTE_VALUES = _byte_values()


class WordHasher:
    """Hashes the words between the single-byte separators that a pattern matches; A-Z count as a-z.

    With ``prefixes`` a word gives a row of hashes: its own, then one for its
    first bytes of each length; 0 where the word is no longer than that.
    """

    def __init__(self, separator: re.Pattern[bytes] = WHITE_SPACE, prefixes: Sequence[int] = ()) -> None:
        self.separator = separator
        self.prefixes = prefixes
        self.in_word = np.array([not separator.match(bytes([b])) for b in range(256)])

    def _slice(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and start offsets of the words in ``data``."""
        raw = np.frombuffer(data, np.uint8)
        padded = np.zeros(len(raw) + 2, np.int8)
        padded[1:-1] = self.in_word[raw]
        edges = np.flatnonzero(np.diff(padded))
        starts, ends = edges[::2], edges[1::2]
        hashed = SpanHasher(BYTE_VALUES[raw])
        words = hashed(starts, ends)
        if not self.prefixes:
            return words, starts
        found = np.zeros((len(words), 1 + len(self.prefixes)), np.uint64)
        found[:, 0] = words
        for column, length in enumerate(self.prefixes, 1):
            longer = ends - starts > length
            found[longer, column] = hashed(starts[longer], starts[longer] + length) ^ np.uint64(length)
        return found, starts

    def _long(self, data: bytes) -> np.ndarray:
        """Hashes of one long text, cut into slices between words."""
        found, start = [], 0
        while start < len(data):
            cut = self.separator.search(data, start + SLICE_BYTES)
            end = cut.end() if cut else len(data)
            found.append(self._slice(data[start:end])[0])
            start = end
        return np.concatenate(found)

    def each(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The word hashes of each text in order; a null text has no words."""
        waiting: list[bytes] = []
        size = 0
        for text in texts:
            data = (text or "").encode()
            if size + len(data) > SLICE_BYTES:
                yield from self._joined(waiting)
                waiting, size = [], 0
            if len(data) > SLICE_BYTES:
                yield self._long(data)
            else:
                waiting.append(data)
                size += len(data) + 1
        yield from self._joined(waiting)

    def _joined(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        if not texts:
            return
        hashes, starts = self._slice(b" ".join(texts))
        ends = np.cumsum([len(t) + 1 for t in texts])
        yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))
