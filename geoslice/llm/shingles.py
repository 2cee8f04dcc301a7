"""Word shingles of whole texts as 64-bit hashes, computed on Arrow string buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Texts are hashed together up to this many bytes; a longer text is hashed alone.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_rng = np.random.default_rng(20240501)
# Codes of bytes as they are, and with A-Z lower-cased.
EXACT_BYTES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE = EXACT_BYTES.copy()
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_PLACE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the rolling base and of its inverse, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _STEP), ("down", _STEP_BACK)):
                powers = np.full(n, base, dtype=np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers, from 0 on, of an odd 64-bit number and of its inverse."""
    return _POWERS.get(n)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every word (run of non-space bytes) of the texts in ``data``.

    Text i is ``data[offsets[i]:offsets[i + 1]]``, the first offset being 0.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    solid = ~_SPACE[data]
    start = solid.copy()
    start[1:] &= ~solid[:-1]
    end = solid.copy()
    end[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    start[edges] = solid[edges]
    end[edges - 1] = solid[edges - 1]
    return np.flatnonzero(start), np.flatnonzero(end)


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, codes: np.ndarray = EXACT_BYTES) -> np.ndarray:
    """A hash of each span of bytes, both ends included."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * up[:len(data)], out=total[1:])
    return mix((total[last + 1] - total[first]) * down[first])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts in ``data``, A-Z lower-cased.

    Returns the words' hashes in order and, per text, the index of its first word.
    """
    first, last = word_spans(data, offsets)
    return span_hashes(data, first, last, _BYTE), np.searchsorted(first, offsets)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of up to ``size`` bytes together; a longer text is a range of its own."""
    offsets = text_offsets(texts)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield at, to
        at = to


def text_offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]


def shingle_sets(texts: pa.Array | pa.ChunkedArray, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text with fewer words than a shingle is one shingle; null, empty and blank texts have none.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    for at, to in blocks(texts):
        offsets = text_offsets(texts)[at:to + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.empty(0, np.uint8)
        hashes, first = word_hashes(data, offsets - offsets[0])
        full = max(len(hashes) - words + 1, 0)
        shingles = np.full(full, np.uint64(words), dtype=np.uint64)
        for k in range(words):
            shingles += hashes[k:k + full] * _PLACE[k]
        shingles = mix(shingles)
        for i in range(to - at):
            a, b = first[i], first[i + 1]
            if b - a >= words:
                yield np.unique(shingles[a:b - words + 1])
            elif b > a:
                own = np.uint64(b - a) + (hashes[a:b] * _PLACE[:b - a]).sum(dtype=np.uint64)
                yield mix(np.array([own], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)
