"""Words, shingles and MinHash labels of many texts at once, on Arrow buffers.

A word is a run of ASCII letters, digits and non-ASCII characters. ASCII and Latin-1 letters
compare without case. A text's shingles are its runs of five words; a shorter text has one
shingle of all its words, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SHINGLE_FACTORS = np.array([pow(0xD1342543DE82EF95, k + 1, 1 << 64) for k in range(SHINGLE_WORDS)], np.uint64)
_powers = np.empty((2, 0), np.uint64)

_codes = np.arange(256)
_IS_WORD = (_codes >= 128) | np.isin(_codes, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base and of its inverse, kept between calls."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, SLICE_BYTES + 1)
        made = np.empty((2, size), np.uint64)
        for row, base in zip(made, (_BASE, _INVERSE), strict=True):
            row[:] = base
            row[0] = 1
            np.multiply.accumulate(row, out=row)
        if size > 4 * SLICE_BYTES:
            return made
        _powers = made
    return _powers


@dataclass
class Text:
    """UTF-8 bytes of consecutive texts; text k of the slice spans offsets[k] to offsets[k+1]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Words in order: hash, byte span, and the text each belongs to; text k has the words
    from ``first[k]`` to ``first[k + 1]``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Text]:
    """A string column in slices of about ``limit`` bytes, without copying. Null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Text(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def lower_bytes(data: np.ndarray) -> np.ndarray:
    out = _LOWER[data]
    latin = np.flatnonzero(data == 0xC3) + 1
    latin = latin[latin < len(data)]
    code = data[latin]
    latin = latin[(code >= 0x80) & (code <= 0x9E) & (code != 0x97)]
    out[latin] += 0x20
    return out


def split_words(text: Text) -> Words:
    inside = np.zeros(len(text.data) + 2, bool)
    inside[1:-1] = _IS_WORD[text.data]
    border = np.zeros(len(text.data) + 1, bool)
    border[text.offsets] = True
    start = np.flatnonzero(inside[1:] & (border | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (border | ~inside[1:]))
    base, inverse = powers(len(text.data) + 1)
    total = np.zeros(len(text.data) + 1, np.uint64)
    np.cumsum((lower_bytes(text.data) + np.uint64(1)) * base[: len(text.data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start])
    return Words(hashes, start, end, np.searchsorted(start, text.offsets))


def shingles(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of groups of words, in order, and where each group's shingles begin.

    ``first[k]`` to ``first[k + 1]`` are the words of group k."""
    counts = np.diff(first)
    made = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    begin = np.zeros(len(made) + 1, np.int64)
    np.cumsum(made, out=begin[1:])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], made)
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    total = padded[at] * _SHINGLE_FACTORS[0]
    short = np.repeat(np.where(counts < SHINGLE_WORDS, first[1:], len(padded)), made)
    for k in range(1, SHINGLE_WORDS):
        term = padded[at + k] * _SHINGLE_FACTORS[k]
        term[at + k >= short] = 0
        total += term
    return mix(total), begin


def minhash_keys(hashes: np.ndarray, begin: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per group and band; a key stands for ``rows`` MinHash labels.

    Groups without shingles get keys of zero; callers leave them out."""
    keys = np.zeros((len(begin) - 1, bands), np.uint64)
    full = np.flatnonzero(np.diff(begin))
    if not len(full):
        return keys
    small = (hashes >> np.uint64(32)).astype(np.uint32)
    factors = np.random.default_rng(20).integers(0, 1 << 31, (bands, rows, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    held = np.empty_like(small)
    for band in range(bands):
        key = np.full(len(full), band + 1, np.uint64)
        for factor, shift in factors[band]:
            np.multiply(small, factor, out=held)
            np.bitwise_xor(held, shift, out=held)
            key = mix(key * _BASE + np.minimum.reduceat(held, begin[full]))
        keys[full, band] = key
    return keys
