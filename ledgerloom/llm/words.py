"""Vectorised word hashing over Arrow text columns.

Word-level operators need the words of whole texts, but not as Python
strings: a 64-bit hash per word is enough to compare words, k-word shingles
and windows.  The functions here work on the UTF-8 bytes of an Arrow column
with numpy, a few megabytes at a time, so memory stays bounded whatever the
length of the texts and the cost is a few nanoseconds a byte.

A *byte class* is a table of 256 entries: 0 for bytes that separate words,
otherwise the byte to hash (which allows folding A-Z to a-z).  All
non-ASCII bytes of a class are word bytes, so multi-byte characters are never
cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; longer texts are worked on in pieces cut
#: between words.
PIECE_BYTES = 1 << 20
#: Rows are grouped until their texts reach this many bytes, or up to this many.
GROUP_BYTES = 4 << 20
GROUP_ROWS = 1 << 15

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1


def _byte_class(separators: bytes, fold: bool) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    if fold:
        table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of anything but a space or the controls 09-0D.
SPACED = _byte_class(b"\x20\x09\x0a\x0b\x0c\x0d", fold=False)
# Byte 0 is a word byte there; it hashes as the otherwise unused byte FF.
SPACED[0] = 0xFF
#: Words are runs of digits, letters and non-ASCII characters, A-Z folded.
ALPHANUMERIC = _byte_class(bytes(b for b in range(128) if not chr(b).isalnum()), fold=True)
#: Every line that is not empty is one "word".
LINES = _byte_class(b"\n", fold=False)
LINES[0] = 0xFF


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that they compare as if random."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(32)
    v *= np.uint64(0xD6E8FEB86659FD93)
    v ^= v >> np.uint64(32)
    v *= np.uint64(0xD6E8FEB86659FD93)
    v ^= v >> np.uint64(32)
    return v


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTables:
    """Powers of an odd base and of its inverse modulo 2**64."""

    def __init__(self):
        self.up = self.down = np.empty(0, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, PIECE_BYTES)
            self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        return self.up, self.down


_TABLES = _PowerTables()


@dataclass
class Words:
    """The words of consecutive rows: ``bounds[i]:bounds[i+1]`` are those of
    row ``first_row + i``; ``starts`` and ``ends`` are byte positions in
    ``data``, of which ``offsets`` bound the rows."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_rows), self.counts)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and row offsets of a string column (NULL is empty)."""
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw, bounds.astype(np.int64)


def _hash_piece(raw: np.ndarray, table: np.ndarray, row_starts: np.ndarray):
    """Words of one piece: hashes, starts and ends.  ``row_starts`` are the
    positions at which a word ends even without a separator."""
    folded = table[raw]
    inside = folded != 0
    edge = np.empty(len(raw) + 1, bool)
    edge[0], edge[-1] = inside[0], inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    glued = row_starts[(row_starts > 0) & (row_starts < len(raw))]
    glued = np.unique(glued[inside[glued] & inside[glued - 1]])
    marks = np.flatnonzero(edge)
    if len(glued):
        marks = np.sort(np.concatenate([marks, glued, glued]))
    starts, ends = marks[0::2], marks[1::2]
    up, down = _TABLES.of(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[folded] * up[:len(raw)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts], starts, ends


def word_groups(column: pa.Array, table: np.ndarray, group_bytes: int = GROUP_BYTES) -> Iterator[Words]:
    """Hashes the words of a text column, some rows at a time."""
    data, offsets = text_buffers(column)
    n, row = len(column), 0
    while row < n:
        last = int(np.searchsorted(offsets, offsets[row] + group_bytes, side="right")) - 1
        last = min(n, max(last, row + 1), row + GROUP_ROWS)
        yield _group(data, offsets[row:last + 1], table, row)
        row = last


def _group(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, row: int) -> Words:
    begin, end = int(offsets[0]), int(offsets[-1])
    parts, at = [], begin
    while at < end:
        stop = min(end, at + PIECE_BYTES)
        while stop < end:  # cut after a separator, or else look further on
            gaps = np.flatnonzero(table[data[at:stop]] == 0)
            if len(gaps):
                stop = at + int(gaps[-1]) + 1
                break
            stop = min(end, stop + PIECE_BYTES)
        hashes, starts, ends = _hash_piece(data[at:stop], table, offsets[:-1] - at)
        parts.append((hashes, starts + at, ends + at))
        at = stop
    if parts:
        hashes, starts, ends = (np.concatenate(x) for x in zip(*parts))
    else:
        hashes, starts, ends = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    bounds = np.searchsorted(starts, offsets)
    return Words(row, mix(hashes), bounds, starts, ends, data, offsets)


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` consecutive words of one row, with the index of
    their first word.  Windows never cross rows."""
    n = len(words.hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    rows = words.row_of_word()
    first = np.flatnonzero(rows[:n] == rows[k - 1:])
    total = words.hashes[:n].copy()
    for j in range(1, k):
        total *= _ODD
        total += words.hashes[j:j + n]
    return mix(total[first] + np.uint64(k)), first


def row_keys(words: Words) -> np.ndarray:
    """One 64-bit value per row that depends on all its words in order."""
    places = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], words.counts)
    return wrapped_sums(mix(words.hashes + places.astype(np.uint64) * _ODD), words.bounds)


def wrapped_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums modulo 2**64 between consecutive ``bounds``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])


def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])
