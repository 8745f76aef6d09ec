"""Words of whole Arrow batches of texts, split and hashed with numpy instead of one Python call per word.

Texts are read as UTF-8 bytes in chunks of about half a megabyte; a longer text is a chunk of its own.
A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

_BYTES = np.arange(256)
#: White space as `[\x20\x09-\x0D]` has it.
WHITE_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Everything that is neither an ASCII letter or digit nor part of a longer UTF-8 character.
NON_ALPHANUMERIC = ~(((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90))
                     | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: np.uint64, length: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < length:
        steps = np.full(max(length, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 4 * CHUNK_BYTES:
            _powers[int(base)] = known
    return known


class Chunk(NamedTuple):
    """Some texts of a batch: rows `first` to `first + len(offsets) - 1`, their bytes, and where each begins."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order: index of the text within its chunk, first byte, end, and 64-bit hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[Chunk]:
    """Cut record batches into chunks of whole texts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer else np.empty(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield Chunk(batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
            first = last


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end) of `data`; equal bytes have equal hashes anywhere."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data))[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers_of(_INVERSE, len(data) + 1)[start] + (end - start).astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE,
               fold: np.ndarray | None = LOWER) -> Words:
    """Maximal runs of bytes that are no separators; words never cross from one text into the next."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    gap = separators[data]
    begins, ends = ~gap, ~gap
    begins[1:] &= gap[:-1] | edge[1:-1]
    ends[:-1] &= gap[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(text, start, end, hash_ranges(data if fold is None else fold[data], start, end))
