"""Words and word hashes of whole texts, computed on Arrow buffers with numpy.

Texts arrive as Arrow string arrays. Word limits are found on the bytes of a
whole batch at once and words are hashed without making a Python object for
each, which costs a few nanoseconds a byte. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

# Bytes of text handled at a time; a longer text is one piece of its own.
PIECE_BYTES = 2 << 20
# Bytes hashed at a time: their powers and sums stay in the CPU's cache.
SEGMENT_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_BYTES = np.arange(256)
FOLD_ASCII = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words that are separated by ASCII white space.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = (
    (_BYTES >= 128)
    | ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
)


@dataclass
class Words:
    """Words of some texts: byte limits in ``data``, and each text's first word in ``first``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_limits: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the limits of each text within them."""
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    limits = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[limits[0] : limits[-1]], limits - limits[0]


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The array cut between rows into pieces of about ``size`` bytes, each with its first row."""
    _, limits = text_bytes(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(limits, limits[row] + size, "right")) - 1)
        yield row, texts.slice(row, stop - row)
        row = stop


def split_words(texts: pa.Array, word_bytes: np.ndarray = SPACED, fold: bool = True) -> Words:
    """Words of the texts: the longest runs of ``word_bytes``; ``fold`` lower-cases A-Z."""
    data, limits = text_bytes(texts)
    if fold:
        data = FOLD_ASCII[data]
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = limits[:-1][(limits[:-1] < len(data))]
    opens[edges] = inside[edges]
    edges = limits[1:][limits[1:] > 0] - 1
    closes[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, limits), limits)


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(words: Words, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
    """64-bit hashes of the whole words, then of their first ``n`` bytes for each ``n`` in ``prefixes``.

    A prefix hash differs from the whole-word hash of the same bytes, and a
    word no longer than the prefix has 0 there.
    """
    starts, ends = words.starts, words.ends
    out = [np.empty(len(starts), np.uint64) for _ in range(1 + len(prefixes))]
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, base + SEGMENT_BYTES, "right")))
        s, e = starts[at:stop] - base, ends[at:stop] - base
        if e[-1] > SEGMENT_BYTES:  # one very long word
            word = words.data[base : base + e[-1]]
            out[0][at] = xxhash.xxh64_intdigest(word.tobytes())
            up = _powers(SEGMENT_BYTES)[0]
            for n, hashes in zip(prefixes, out[1:], strict=True):  # as for other words below
                beginning = (word[:n].astype(np.uint64) + np.uint64(1)) * up[:n]
                hashes[at] = mix(beginning.sum(keepdims=True) + np.uint64(n))[0]
            at = stop
            continue
        up, down = _powers(SEGMENT_BYTES)
        sums = np.zeros(e[-1] + 1, np.uint64)
        np.cumsum((words.data[base : base + e[-1]].astype(np.uint64) + np.uint64(1)) * up[: e[-1]], out=sums[1:])
        first, scale = sums[s], down[s]
        out[0][at:stop] = mix((sums[e] - first) * scale)
        for n, hashes in zip(prefixes, out[1:], strict=True):
            part = mix((sums[np.minimum(s + n, e)] - first) * scale + np.uint64(n))
            hashes[at:stop] = np.where(e - s > n, part, 0)
        at = stop
    return out
