"""Vectorised word hashing over Arrow text columns.

Texts stay in Arrow's byte buffer: letters A-Z are lower-cased by byte arithmetic, word borders come from a
256-entry byte table, and every word gets a 64-bit hash from one running polynomial sum, so no Python string is
made per word. Texts are handled in chunks of a few megabytes; a single longer text forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes of words that end at ASCII white space only.
SPACED_WORDS = ~_byte_set((0x09, 0x0D), (0x20, 0x20))
#: Bytes of words made of lower-cased letters, digits and everything beyond ASCII.
PLAIN_WORDS = _byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


class TextChunk(NamedTuple):
    """Some consecutive texts: ``raw`` holds their bytes, text k spans ``offsets[k]:offsets[k + 1]``."""

    first: int
    raw: np.ndarray
    offsets: np.ndarray


class WordChunk(NamedTuple):
    """Words of some consecutive texts: text k of the chunk has the hashes ``bounds[k]:bounds[k + 1]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """The byte buffers of a text column, a few megabytes at a time; null texts count as empty."""
    if len(texts) == 0:
        return
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, side="right")) - 1)
        yield TextChunk(at, raw[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


# powers up to one block; those of further blocks are a product of two, so the tables stay small for texts of any length
_BLOCK_BITS = 16
_BLOCK = 1 << _BLOCK_BITS
_UP, _DOWN = _powers(int(_STEP), _BLOCK), _powers(int(_STEP_INVERSE), _BLOCK)


def lower_bytes(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[raw]


def word_spans(chunk: TextChunk, word_bytes: np.ndarray, lowered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; words never cross from one text into the next."""
    inside = word_bytes[lowered]
    borders = chunk.offsets[(chunk.offsets > 0) & (chunk.offsets < len(inside))]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[borders] = inside[borders]
    last = inside
    last[:-1] &= ~inside[1:] | _flags(borders - 1, len(inside) - 1)
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _flags(at: np.ndarray, length: int) -> np.ndarray:
    flags = np.zeros(length, dtype=bool)
    flags[at] = True
    return flags


def word_hashes(texts: pa.Array, word_bytes: np.ndarray, lower: bool = True,
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[WordChunk]:
    """Hashes of all words of a text column, chunk by chunk."""
    for chunk in text_chunks(texts, chunk_bytes):
        if not len(chunk.raw):
            yield WordChunk(chunk.first, np.zeros(0, np.uint64), np.zeros(len(chunk.offsets), np.int64))
            continue
        lowered = _LOWER[chunk.raw] if lower else chunk.raw
        starts, ends = word_spans(chunk, word_bytes, lowered)
        yield WordChunk(chunk.first, span_hashes(lowered, starts, ends), np.searchsorted(starts, chunk.offsets))


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span."""
    blocks = len(raw) // _BLOCK + 1
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    for k, scale in enumerate(_powers(pow(int(_STEP), _BLOCK, 1 << 64), blocks)):
        own = raw[k * _BLOCK:(k + 1) * _BLOCK]
        sums[1 + k * _BLOCK:1 + k * _BLOCK + len(own)] = _BYTE_VALUES[own] * _UP[:len(own)] * scale
    np.cumsum(sums, out=sums)
    far = _powers(pow(int(_STEP_INVERSE), _BLOCK, 1 << 64), blocks)
    return mix((sums[ends] - sums[starts]) * _DOWN[starts & (_BLOCK - 1)] * far[starts >> _BLOCK_BITS])


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; empty when there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * _STEP + words[k:k + count]
    return mix(total)


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
