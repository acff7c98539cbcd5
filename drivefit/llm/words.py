"""Hashes of the words of many texts at once, held as flat arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IN_WORD = np.ones(256, bool)
IN_WORD[[32, 9, 10, 11, 12, 13]] = False
SLICE = 1 << 21


def pieces(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of an array of strings that hold about `SLICE` bytes each, or one longer text."""
    ends = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0), np.int64))
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE, side="right")))
        yield at, upto
        at = upto


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _slice_hashes(data: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of `data`; a word also ends where `opens` says that a text begins."""
    letter = IN_WORD[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1] | opens[1:]
    at = np.flatnonzero(letter)
    if not len(at):
        return at, np.empty(0, np.uint64)
    heads = np.flatnonzero(first[at])
    offset = np.arange(len(at)) - np.repeat(heads, np.diff(np.append(heads, len(at))))
    powers = np.full(offset.max() + 1, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    return at[heads], _mixed(np.add.reduceat((data[at] + np.uint64(1)) * powers[offset], heads))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of an array of strings, and for each text the number of words up to its end.

    Words are runs of characters other than space and the control characters
    9 to 13.  A null text has none.  Works through slices of the data, so
    that a very long text needs little more memory than its hashes.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    edges = offsets - offsets[0]
    starts, hashes, at = [], [], 0
    while at < len(data):
        upto = min(at + SLICE, len(data))
        while upto < len(data) and IN_WORD[data[upto]]:  # up to the next space, so that no word is cut
            gap = np.flatnonzero(~IN_WORD[data[upto:upto + SLICE]])
            upto += int(gap[0]) if len(gap) else len(data[upto:upto + SLICE])
        opens = np.zeros(upto - at, bool)
        inside = edges[(edges >= at) & (edges < upto)] - at
        opens[inside] = True
        found, own = _slice_hashes(data[at:upto], opens)
        starts.append(found + at)
        hashes.append(own)
        at = upto
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), edges[1:])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every `size` consecutive words; windows across two texts are included."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + words[k:k + count]
    return _mixed(total)
