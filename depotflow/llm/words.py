"""Words and word n-grams of many texts at once, as NumPy arrays.

The operators that compare texts need the words of every document, but rarely the words
themselves: 64-bit hashes are enough to count, sort and match them. The functions here work on the
bytes of a whole Arrow column, so a task spends no Python time per word. Both kinds of word are
bounded by ASCII characters only, which in UTF-8 never occur inside another character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes of words split at white space.
SPACED = ~SPACES
#: Bytes of words made of digits, ASCII letters and all characters beyond ASCII.
ALPHANUMERIC = np.array([c >= 128 or bytes([c]).isalnum() for c in range(256)])
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], dtype=np.uint8)

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of a column of texts: row of the text, first and last byte in `data`, and hash."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums and products of them make good hashes."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `max_bytes` of text; a longer text stays whole."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
        for begin, end in zip(edges, edges[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (one more for the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = True) -> Words:
    """All words of the texts in order; nulls have none. `lower` reads A-Z as a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, row, start, end, _hashes(data, inside[1:-1], start, end))


def _hashes(data: np.ndarray, inside: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial in the codes of a word's bytes, for every word."""
    if not len(start):
        return np.zeros(0, np.uint64)
    lengths = end - start
    powers = np.cumprod(np.full(lengths.max(), _PRIME), dtype=np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    return mix(np.add.reduceat(_BYTE_CODES[data[inside]] * powers[place], first))


def ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word (as an index) and hash of every run of `size` words within one text."""
    count = len(words.hash) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(words.row[:count] == words.row[size - 1 :])
    total = np.zeros(count, np.uint64)
    for i, factor in enumerate(np.cumprod(np.full(size, _PRIME), dtype=np.uint64)):
        total += words.hash[i : i + count] * factor
    return first, mix(total[first])
