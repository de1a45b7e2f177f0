"""Word and shingle hashes of whole columns of text, computed with numpy on Arrow buffers.

A word is a run of bytes without ASCII white space (``\\x20`` and ``\\x09``-``\\x0D``), with A-Z
lower-cased; all other characters stay as they are. Null texts count as empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: For comparing words only: ASCII punctuation separates words as white space does.
_PUNCTUATION = _SPACE.copy()
_PUNCTUATION[:48] = _PUNCTUATION[58:65] = _PUNCTUATION[91:97] = _PUNCTUATION[123:128] = True
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)

# Texts are hashed in pieces of about this many bytes, which bounds the memory of a task.
PIECE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> _HALF)) * _ODD2
    x = (x ^ (x >> _HALF)) * _ODD2
    return x ^ (x >> _HALF)


def pieces(texts: pa.Array, limit: int = PIECE_BYTES):
    """Yield ``(first row, part)`` so that parts hold about ``limit`` bytes; a longer text is one part."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield first, texts.slice(first, last - first)
        first = last


def word_hashes(texts: pa.Array, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a large_string array without nulls.

    Without ``punctuation``, ASCII punctuation and control characters separate words too. Returns the
    hashes of all words in order, and for each text the index of its first word (one
    more entry at the end holds the total).
    """
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.zeros(high - low + 8, dtype=np.uint8)
    if high > low:
        data[:-8] = _LOWER[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[low:high]]
    solid = ~(_SPACE if punctuation else _PUNCTUATION)[data[:-8]]
    begins = np.zeros(high - low + 1, dtype=bool)
    begins[offsets - low] = True
    edge = np.ones(high - low + 1, dtype=bool)
    edge[1:] = ~solid
    starts = np.flatnonzero(solid & (edge[:-1] | begins[:-1]))
    after = np.ones(high - low, dtype=bool)
    after[:-1] = ~solid[1:]
    ends = np.flatnonzero(solid & (after | begins[1:])) + 1
    left = ends - starts
    hashes = left.astype(np.uint64) * _ODD
    windows = np.ndarray((max(high - low, 1),), dtype="<u8", buffer=data.data, strides=(1,))
    rows, at = np.arange(len(starts)), starts
    while rows.size:
        chunk = windows[at] & _MASKS[np.minimum(left, 8)]
        hashes[rows] = mix(hashes[rows] ^ chunk) + _ODD
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return hashes, np.searchsorted(starts, offsets - low)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words inside each text.

    A text with fewer words has its whole sequence as one shingle, an empty text has none. Returns
    the hashes in order and for each text the index of its first shingle, as ``word_hashes`` does.
    """
    counts = np.diff(first)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64) * _ODD) | np.uint64(1)
    total = len(words)
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    every = np.zeros(total, dtype=np.uint64)
    for k in range(width):
        every += padded[k:k + total] * factors[k]
    short = np.flatnonzero((counts > 0) & (counts < width))
    for row in short:
        own = words[first[row]:first[row + 1]]
        every[first[row]] = (own * factors[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(ends[-1]) + np.repeat(first[:-1] - ends[:-1], sizes)
    return mix(every[places]), ends
