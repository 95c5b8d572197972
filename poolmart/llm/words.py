"""Words and shingles of whole Arrow text columns as numpy arrays.

A text column is one run of UTF-8 bytes with an offset per row. Splitting, lower-casing and
hashing work on that run at once, in slices of a few megabytes, so that the cost per word is
a few array operations and memory stays bounded. Null texts count as empty.

A word's hash is a polynomial over its bytes modulo 2**64, taken from running sums and then
mixed; equal words have equal hashes wherever they stand. Two different words share a hash
with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SHORT = np.uint64(0x5851F42D4C957F2D)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _bytes_where(test) -> np.ndarray:
    return np.array([test(b) for b in range(256)])


#: White space: space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = _bytes_where(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
#: Everything in ASCII but letters and digits.
PUNCTUATION = _bytes_where(lambda b: b < 0x80 and not chr(b).isalnum())

_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _EXACT[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, up to ``n``."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


class TextSlice(NamedTuple):
    """Some neighbouring rows of a text column: the bytes, and where each row begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of about ``most_bytes``; a longer row is a slice of its own."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextSlice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


class Runs(NamedTuple):
    """Sums from which the hash of any stretch of bytes follows."""

    sums: np.ndarray
    inverse: np.ndarray

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def hash_runs(data: np.ndarray, fold_case: bool = True) -> Runs:
    """Prepare the hashes of stretches of ``data``; ``fold_case`` reads A-Z as a-z."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * power[: len(data)], out=sums[1:])
    return Runs(sums, inverse)


class Words(NamedTuple):
    """Words of several texts: ``first[d]`` to ``first[d + 1]`` are those of text ``d``."""

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    runs: Runs


def find_words(part: TextSlice, separators: np.ndarray, fold_case: bool = True) -> Words:
    """The words of each text: longest runs of bytes that are no separators; ``fold_case`` reads A-Z as a-z."""
    data, offsets = part.data, part.offsets
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    runs = hash_runs(data, fold_case)
    return Words(np.searchsorted(starts, offsets), starts, ends, runs.hashes(starts, ends), runs)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and where each text's begin.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    first, hashes = words.first, words.hashes
    counts = np.diff(first)
    end = np.repeat(first[1:], counts)
    at = np.arange(len(hashes))
    padded = np.concatenate([hashes, np.full(size, _SHORT)])
    out = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        word = np.where(at + k < end, padded[k : k + len(hashes)], _SHORT)
        out = (out ^ word) * np.uint64(_BASE) + np.uint64(k + 1)
        out ^= out >> np.uint64(29)
    keep = at + size <= end
    short = (counts > 0) & (counts < size)
    keep[first[:-1][short]] = True
    totals = np.where(counts >= size, counts - size + 1, counts > 0)
    return mix(out[keep]), np.concatenate([[0], np.cumsum(totals)])


def word_runs(words: Words) -> Runs:
    """Prepare the hashes of runs of words, of any length, from their places."""
    power, inverse = _power_tables(len(words.hashes) + 1)
    sums = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(words.hashes * power[: len(words.hashes)], out=sums[1:])
    return Runs(sums, inverse)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every span, one span after another."""
    total = np.cumsum(lengths)
    if not len(total) or not total[-1]:
        return np.zeros(0, np.int64)
    return np.arange(total[-1]) + np.repeat(starts - (total - lengths), lengths)
