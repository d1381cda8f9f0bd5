"""Words of Arrow text batches as numpy arrays of 64-bit hashes.

Texts stay UTF-8 bytes: the word classes used here separate words only by ASCII
characters, so a byte table decides where words begin and end. Work goes slice by
slice, so memory follows the slice size and not the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_byte = np.arange(256)
#: Everything but the ASCII white space characters (0x20 and 0x09 to 0x0D).
NOT_SPACE = ~((_byte == 0x20) | ((_byte >= 0x09) & (_byte <= 0x0D)))
#: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = ((_byte >= 0x30) & (_byte <= 0x39)) | ((_byte >= 0x61) & (_byte <= 0x7A)) | (_byte >= 0x80) \
    | ((_byte >= 0x41) & (_byte <= 0x5A))
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.where((_byte >= 0x41) & (_byte <= 0x5A), _byte + 32, _byte).astype(np.uint8)

_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX1
    h = (h ^ (h >> np.uint64(27))) * _MIX2
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive documents; document ``i`` has the words ``first[i]:first[i + 1]``."""

    rows: range  # of the batch
    data: np.ndarray  # the slice's bytes, lower-cased if asked for
    start: np.ndarray  # byte positions of each word in data
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    offset: np.ndarray  # where each document begins in data

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and document of every run of ``size`` words inside one document."""
        count = np.diff(self.first)
        doc = np.repeat(np.arange(len(count)), np.maximum(count - size + 1, 0))
        skipped = np.cumsum(np.minimum(count, size - 1)) - np.minimum(count, size - 1)
        return np.arange(len(doc)) + skipped[doc], doc


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and where each row starts; NULL counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    return np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8), offsets


def batch_words(column: pa.Array, is_word: np.ndarray = NOT_SPACE, lower: bool = False,
                slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of a text column, in slices of whole documents of about ``slice_bytes``."""
    data, offsets = text_bytes(column)
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + slice_bytes, "right")) - 1)
        yield _words(range(i, j), data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], is_word, lower)
        i = j


def _words(rows: range, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, lower: bool) -> Words:
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = LOWER[data] if lower else data
    inside = is_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]  # a word also ends with its document
    begins[offsets[:-1][full]] = inside[offsets[:-1][full]]
    ends[offsets[1:][full] - 1] = inside[offsets[1:][full] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(rows, padded[:len(data)], start, end, span_hashes(padded, start, end), np.searchsorted(start, offsets),
                 offsets)


def span_hashes(padded: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte span, eight bytes at a time; ``padded`` has eight bytes to spare."""
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    length = end - start
    h = length.astype(np.uint64) * np.uint64(_BASE)
    todo, at = np.arange(len(start)), 0
    while len(todo):
        left = length[todo] - at
        part = eight[start[todo] + at]
        part &= np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(8) * (8 - np.minimum(left, 8)).astype(np.uint64))
        h[todo] = mix(h[todo] ^ part)
        at += 8
        todo = todo[left > 8]
    return h


def run_hashes(h: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """Hash of the run of ``size`` words beginning at each position of ``start``.

    A run's sum of hashes weighted by powers of an odd base is the difference of two
    prefix sums, so the cost doesn't depend on ``size``.
    """
    if not len(start):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(_BASE, len(h)), _powers(pow(_BASE, -1, 1 << 64), len(h))
    total = np.zeros(len(h) + 1, np.uint64)
    np.cumsum(h * power, out=total[1:])
    return mix((total[start + size] - total[start]) * inverse[start])


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2 ... modulo 2**64; the longest table so far is kept for the next slice."""
    table = _POWERS.get(base)
    if table is None or len(table) < n:
        table = np.full(n, base, np.uint64)
        table[0] = 1
        table = _POWERS[base] = np.multiply.accumulate(table)
    return table[:n]
