"""Token ids of whole texts from a tokenizer file, with the ids of words kept for reuse.

Valid for tokenizers that split at white space and drop it, so that a text's ids
are those of its words one after the other.  Words are told by 64-bit hashes, so that a text
is looked up and put together as arrays; only new words go through the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from geoslice.llm.shingles import blocks, span_hashes, text_offsets, word_spans

# Places in the table of known words, and ids and stems kept before it is begun anew (about 200 MB in all).
SLOTS = 1 << 21
MAX_IDS = 1 << 23
MAX_STEMS = 500_000
_MARK = "|"


class WordTokenizer:
    """Encodes texts as bytes of little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = self._ids(_MARK)
        self.stems: dict[str, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.at, self.sizes = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
        self.ids, self.used = np.zeros(1 << 20, "<u4"), 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn_stems(self, stems: set[str]) -> None:
        """Encode new stems together, kept apart by a mark that none of them holds."""
        if len(self.stems) > MAX_STEMS:
            self.stems = {}
        known = self.stems
        new = [s for s in {*stems, ".", ","} if s not in known]
        plain = [s for s in new if _MARK not in s]
        for s in new:
            if _MARK in s:
                known[s] = self._ids(s).tobytes()
        for at in range(0, len(plain), 2000):
            part = plain[at:at + 2000]
            ids = self._ids(f" {_MARK} ".join(part))
            cuts = np.flatnonzero(ids == self.mark[0]) if len(self.mark) == 1 else []
            if len(cuts) == len(part) - 1:
                raw, edges = ids.tobytes(), [-1, *cuts.tolist(), len(ids)]
                for s, a, b in zip(part, edges, edges[1:]):
                    known[s] = raw[4 * a + 4:4 * b]
            else:
                for s in part:
                    known[s] = self._ids(s).tobytes()

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word; a full stop or comma after a letter is a token of its own, and case makes no difference."""
        stems = [w[:-1] if w[-1] in ".," and w[-2:-1].isalpha() else w for w in words]
        stems = [s.lower() if s.isascii() else s for s in stems]
        self._learn_stems(set(stems))
        known = self.stems
        return [known[s] if len(s) == len(w) else known[s] + known[w[-1]] for s, w in zip(stems, words)]

    def _learn(self, data: np.ndarray, first: np.ndarray, last: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Store the ids of new words; returns where they stand and how many there are."""
        raw = data.tobytes()
        found = self._word_ids([raw[a:b + 1].decode() for a, b in zip(first.tolist(), last.tolist())])
        sizes = np.array([len(ids) // 4 for ids in found], np.int64)
        ids = np.frombuffer(b"".join(found), "<u4")
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), "<u4")])
        self.ids[self.used:self.used + len(ids)] = ids
        at = self.used + np.cumsum(sizes) - sizes
        self.used += len(ids)
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        self.hashes[slots], self.at[slots], self.sizes[slots] = hashes, at, sizes
        return at, sizes

    def _encode_block(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
        if self.used > MAX_IDS:
            self._forget()
        first, last = word_spans(data, offsets)
        hashes = span_hashes(data, first, last)
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        missing = np.flatnonzero(self.hashes[slots] != hashes)
        at, sizes = self.at[slots], self.sizes[slots]
        if len(missing):
            new, where, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            example = missing[where]
            # Taken from here and not from the table, where two new words may want one place.
            new_at, new_sizes = self._learn(data, first[example], last[example], new)
            at[missing], sizes[missing] = new_at[which], new_sizes[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(at - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[np.searchsorted(first, offsets)].tolist()
        raw = data.tobytes()
        unusual = any(s in raw for s in self.special)
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            text = raw[offsets[i]:offsets[i + 1]] if unusual else b""
            # Special strings may reach across words.
            yield self._ids(text.decode()).tobytes() if unusual and any(s in text for s in self.special) else ids[a:b].tobytes()

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text in turn, without special tokens around it; a null text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        raw = texts.buffers()[2]
        for at, to in blocks(texts):
            offsets = text_offsets(texts)[at:to + 1]
            data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.empty(0, np.uint8)
            yield from self._encode_block(data, offsets - offsets[0])


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process, whose known words serve all tasks that run in it."""
    return WordTokenizer(path)
