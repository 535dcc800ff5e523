"""Words of many texts at once, as numpy arrays.

A block is a run of texts laid out in one array of code points. Word limits,
word hashes and word n-gram hashes are then computed for the whole block,
which costs a few nanoseconds a character instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Texts are taken together until a block has about this many characters. A
# longer text forms a block of its own, so memory follows the longest text.
BLOCK_CHARS = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def text_slices(texts: Sequence[str], limit: int = BLOCK_CHARS) -> Iterator[slice]:
    """Consecutive slices of ``texts`` with about ``limit`` characters each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield slice(start, len(texts))


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts, with a line feed before, between and
    after them, and the position at which each text begins (one more entry
    closes the last)."""
    joined = "\n" + "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    return points, np.concatenate(([1], 1 + np.cumsum(lengths + 1)))


def classify(points: np.ndarray, test) -> np.ndarray:
    """``test`` (from characters to values) of every code point, evaluated
    once per distinct character."""
    seen = np.zeros(0x110000, dtype=bool)
    seen[points] = True
    distinct = np.flatnonzero(seen).astype(np.uint32)
    values = np.asarray(test(distinct.view("U1")))
    table = np.zeros(0x110000, dtype=values.dtype)
    table[distinct] = values
    return table[points]


def compact(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order and, for each value, its place among them;
    by a table where the values' upper bound allows, else by sorting."""
    if bound > 1 << 24:
        return np.unique(values, return_inverse=True)
    seen = np.zeros(bound, dtype=bool)
    seen[values] = True
    distinct = np.flatnonzero(seen)
    place = np.zeros(bound, dtype=np.int32)
    place[distinct] = np.arange(len(distinct), dtype=np.int32)
    return distinct, place[values]


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


class SpanHasher:
    """64-bit hashes of spans of a value array, from prefix sums of a
    polynomial modulo 2^64. The powers are kept between calls."""

    def __init__(self) -> None:
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        def powers(base: int) -> np.ndarray:
            out = np.full(size, base, dtype=np.uint64)
            out[0] = 1
            return np.cumprod(out, dtype=np.uint64)

        self._power, self._inverse = powers(_BASE), powers(_BASE_INVERSE)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Prefix sums to pass to ``spans``."""
        if len(values) >= len(self._power):
            self._grow(2 * len(values) + 2)
        out = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * self._power[: len(values)], out=out[1:])
        return out

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((sums[ends] - sums[starts]) * self._inverse[starts])


class WordBlock:
    """The words (runs of letters and digits, in lower case) of some texts.

    ``hashes`` has a 64-bit hash per word; the words of text i are those from
    ``first[i]`` up to ``first[i + 1]``. ``starts`` and ``ends`` are word
    limits in ``points``.
    """

    def __init__(self, texts: Sequence[str], hasher: SpanHasher) -> None:
        self.hasher = hasher
        self.points, begins = code_points([t.lower() for t in texts])
        inside = classify(self.points, np.char.isalnum)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.sums = hasher.sums(self.points)
        self.hashes = hasher.spans(self.sums, self.starts, self.ends)
        self.first = np.searchsorted(self.starts, begins)

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hash of the first ``length`` characters of each word."""
        return self.hasher.spans(self.sums, self.starts, np.minimum(self.ends, self.starts + length))


def word_blocks(texts: Sequence[str]) -> Iterator[tuple[slice, WordBlock]]:
    """The texts' words, block by block, with the slice of texts in each."""
    hasher = SpanHasher()
    for part in text_slices(texts):
        yield part, WordBlock(texts[part], hasher)


_STEPS = np.array([pow(0xC2B2AE3D27D4EB4F, k + 1, 1 << 64) for k in range(64)], dtype=np.uint64)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words (n at most 64); one hash
    of all the words where there are fewer; none where there is no word."""
    n = min(n, len(hashes))
    if n == 0:
        return hashes[:0]
    count = len(hashes) - n + 1
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out += hashes[k : k + count] * _STEPS[k]
    return mixed(out + np.uint64(n))
