"""Word and phrase hashes of whole texts, computed on Arrow batches with numpy.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
Every text of a batch is hashed at once: the bytes of all texts lie behind each
other in one Arrow buffer, and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 4_000_000

_random = np.random.default_rng(20240607)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_EXACT = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EXACT[_SPACE] = 0
_LOWER = _EXACT.copy()
_LOWER[65:91] = _EXACT[97:123]
_APART = _SPACE.copy()  # every ASCII character that is no letter
_APART[:128] = [not chr(c).isalpha() for c in range(128)]
_LETTERS = np.where(_APART, np.uint64(0), _LOWER)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them is a good hash."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts behind each other, and where each text begins (one more entry: the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes of text each; a longer text stands alone."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        _, offsets = flat_bytes(column)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False, letters: bool = False,
                front: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and for each text the index of its first word (one more entry: the end).

    ``lower`` takes A-Z as a-z. ``letters`` does too, and digits and ASCII signs also part words.
    With ``front`` only so many bytes of each word count.
    """
    inside = ~(_APART if letters else _SPACE)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < len(data)]
    begins[at] = inside[at]
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, offsets)
    if not len(start):
        return np.zeros(0, np.uint64), first
    gaps = np.diff(np.append(start, len(data)))
    powers = np.cumprod(np.full(int(gaps.max()), _STEP))
    within = np.arange(start[0], len(data)) - np.repeat(start, gaps)
    values = (_LETTERS if letters else _LOWER if lower else _EXACT)[data[start[0]:]] * powers[within]
    if front:
        values[within >= front] = 0
    return mix(np.add.reduceat(values, start - start[0])), first


def phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on, for as many as fit the array.

    Phrases that run over the end of a text are included; callers leave them out.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, length):
        total *= _STEP
        total += words[k:k + n]
    return mix(total)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``length`` steps of each entry, behind each other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) - np.repeat(before - starts, lengths)
