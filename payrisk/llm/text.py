"""Words, shingles and hashes of whole texts, computed on Arrow buffers.

A word is a run of bytes other than the space and the ASCII controls tab to carriage return, so
UTF-8 text can be cut without decoding it. Every function takes all texts of a slice at once and
returns flat arrays, which keeps the work in numpy. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same words as a Java regular expression, for SQL functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Bytes of text handled at once; temporary arrays take about 60 times as much.
SLICE_BYTES = 1 << 21
#: Rows handled at once. Row numbers share 64 bits with hashes, of which 52 are left.
SLICE_ROWS = 1 << 12

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of a slice in text order: byte range, row in the slice, and first word of each row."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text stands alone."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        stop = min(max(at + 1, int(np.searchsorted(ends, before + limit, "right"))), at + SLICE_ROWS)
        yield batch.slice(at, stop - at)
        at = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each text in them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """Lower-case A-Z only."""
    return _LOWER[raw]


def find_words(raw: np.ndarray, offsets: np.ndarray) -> Words:
    """All words, never reaching across two texts."""
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~_SPACE[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, row, np.searchsorted(row, np.arange(len(offsets))))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in (_BASE, inverse))


def hash_spans(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running sum over all bytes."""
    power, inverse = _powers(1 << max(21, int(len(raw)).bit_length()))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[raw] * power[: len(raw)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def hash_windows(raw: np.ndarray, width: int) -> np.ndarray:
    """The hash that ``hash_spans`` gives, for every byte range of one width."""
    power, inverse = _powers(1 << max(21, int(len(raw)).bit_length()))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[raw] * power[: len(raw)], out=total[1:])
    return mix((total[width:] - total[:-width]) * inverse[: len(raw) - width + 1] + np.uint64(width))


def shingles(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each run of ``size`` words; a shorter text gives its whole word sequence once."""
    n, count = len(hashes), np.diff(words.first)
    full = np.flatnonzero(words.row[size - 1 :] == words.row[: n - size + 1]) if n >= size else np.empty(0, np.int64)
    value = np.full(len(full), size, np.uint64)
    for k in range(size):
        value = mix(value + hashes[full + k])
    short = np.flatnonzero((count > 0) & (count < size))
    rest = count[short].astype(np.uint64)
    for k in range(size - 1):
        here = count[short] > k
        at = np.minimum(words.first[short] + k, max(n - 1, 0))
        rest = np.where(here, mix(rest + hashes[at]), rest) if len(short) else rest
    value, row = np.r_[value, rest], np.r_[words.row[full], short]
    order = np.argsort(row, kind="stable")
    return value[order], row[order]


def sort_in_rows(value: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The upper 52 bits of each hash, ascending in each row, with the rows."""
    key = np.sort((row.astype(np.uint64) << np.uint64(52)) | (value >> np.uint64(12)))
    return key & np.uint64((1 << 52) - 1), (key >> np.uint64(52)).astype(np.int64)


def distinct_sets(value: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 52-bit hashes of each row, ascending, and the offsets of the rows in them."""
    value, row = sort_in_rows(value, row)
    new = np.r_[True, (value[1:] != value[:-1]) | (row[1:] != row[:-1])] if len(value) else np.empty(0, bool)
    return value[new], np.searchsorted(row[new], np.arange(rows + 1))


def shingle_sets(column: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Set of lower-cased word shingles of each text: hashes and row offsets."""
    raw, offsets = text_bytes(column)
    raw = lower_ascii(raw)
    words = find_words(raw, offsets)
    return distinct_sets(*shingles(hash_spans(raw, words.start, words.end), words, size), len(column))
