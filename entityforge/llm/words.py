"""Word and shingle hashes of whole Arrow text batches, computed with numpy.

A batch is looked at as one byte array: words are runs of bytes that are no separator, each
hashed by a rolling polynomial modulo 2**64, so the cost is a few vector operations a byte and
no Python object is made for a word. Missing text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space between words: the space and the bytes 0x09 to 0x0D.
SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: White space and every other ASCII byte that is neither a letter nor a digit.
NOT_WORD = bytes(b for b in range(128) if not chr(b).isalnum())
#: First and last code points of scripts that put no spaces between words: Thai to Burmese, Khmer, Chinese and Japanese.
SPACELESS = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x312F), (0x3190, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))
#: Bytes of text that are handled at once.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)
#: Every byte, A to Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


class Words(NamedTuple):
    """Words of some texts: hashes, byte ranges in ``data`` and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64.

    Those for a slice of usual size are kept; a longer text makes its own.
    """
    global _powers
    if len(_powers[0]) >= n:
        return _powers[0][:n], _powers[1][:n]
    made, usual = [], n <= SLICE_BYTES + 2
    for base in (_BASE, _UNBASE):
        row = np.full(min(n + n // 4, SLICE_BYTES + 2) if usual else n, base, np.uint64)
        row[0] = 1
        made.append(np.cumprod(row))
    if usual:
        _powers = made[0], made[1]
    return made[0][:n], made[1][:n]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``limit`` bytes of text; a longer text comes alone, whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < batch.num_rows:
        done = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts (one more entry at the end)."""
    whole = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = whole.buffers()
    bounds = np.frombuffer(offsets, np.int64)[whole.offset : whole.offset + len(whole) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def words_of(texts: pa.Array, separators: bytes = SPACE, characters: bool = False) -> Words:
    """All words of the texts, A to Z taken as lower case.

    With ``characters``, each character of a script without spaces is a word.
    """
    data, bounds = text_bytes(texts)
    return split_bytes(LOWER[data], bounds, separators, spaceless(data) if characters else None)


def spaceless(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces start and end in UTF-8 bytes."""
    lead = np.flatnonzero(data >= 0xE0)
    size = np.where(data[lead] >= 0xF0, 4, 3)
    code = data[lead].astype(np.int64) & np.where(size == 4, 7, 15)
    for j in (1, 2, 3):
        code = np.where(j < size, code << 6 | data[np.minimum(lead + j, len(data) - 1)] & 63, code)
    alone = np.zeros(len(lead), bool)
    for first, last in SPACELESS:
        alone |= (code >= first) & (code <= last)
    return np.concatenate([lead[alone], (lead + size)[alone]])


def split_bytes(data: np.ndarray, bounds: np.ndarray, separators: bytes = SPACE, breaks: np.ndarray | None = None) -> Words:
    """Words of the byte ranges between ``bounds``; a word never crosses a bound, nor one of ``breaks``."""
    n = len(data)
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    inside = ~apart[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[bounds[:-1][bounds[:-1] < n]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    if breaks is not None:
        before[breaks[breaks < n]] = False
        after[breaks[breaks > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    parts = sums[1:]  # filled in place, as new memory for each step costs more than the step
    np.add(data, np.uint64(1), out=parts)
    parts *= up[:n]
    np.cumsum(parts, out=parts)
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds), data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text of each.

    A text with fewer words gives its whole sequence as one; a text without words gives none.
    """
    n = len(words.hashes)
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    place = np.arange(n)
    left = words.offsets[1:][text] - place
    out, up = np.zeros(n, np.uint64), powers(size + 1)[0]
    for j in range(min(size, n)):
        out[: n - j] += np.where(left[: n - j] > j, words.hashes[j:] * up[j + 1], np.uint64(0))
    keep = (left >= size) | (place == words.offsets[:-1][text])
    return mix(out[keep]), text[keep]


def pieces_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges as an Arrow array of binary values."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])]
    )
