"""Find and collapse periodic stretches of words, such as a phrase or a list said over and over.

A run is a stretch of consecutive words in which words ``period`` places apart
are equal, at least twice as long as its period, and no longer extendable.
Every word of a run comes in it twice, so a word that occurs once in a segment of the text
can't belong to one: such words split the segment, and the parts are split
again until nothing changes, which is where most ordinary text ends.  Only
segments that survive are scanned: at small lags each word is compared with the one
``lag`` places on, at larger ones only where a passage comes back at that lag.

Texts are handled in blocks as arrays of word hashes, with no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslice.llm.shingles import blocks, mix, powers, span_hashes, text_offsets, word_spans

MIN_WORDS = 12
# Lags below this are compared everywhere; it is twice the length of the shortest passages looked up.
SMALL_LAGS = 8

RUN = "struct<start: long, length: long, period: long>"


def _surviving(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Positions of the words left when words that occur once in their segment split it, over and over.

    ``text`` numbers the text of each word; a segment never crosses texts.
    """
    at, segment, done = np.arange(len(words)), text, []
    while len(at):
        order = np.argsort(mix(words[at] + mix(segment.astype(np.uint64))), kind="stable")
        w, s = words[at][order], segment[order]
        same = (w[1:] == w[:-1]) & (s[1:] == s[:-1])
        often = np.zeros(len(at), bool)
        often[order[1:]] |= same
        often[order[:-1]] |= same
        # A segment that loses no word is stable; only the others are split and looked at again.
        changed = np.zeros(int(segment[-1]) + 1, bool)
        changed[segment[~often]] = True
        done.append(at[~changed[segment]])
        keep = often & changed[segment]
        at, segment = at[keep], segment[keep]
        if not len(at):
            break
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1] + 1) | (segment[1:] != segment[:-1])
        segment = np.cumsum(new) - 1
        long_enough = np.bincount(segment)[segment] >= MIN_WORDS
        at, segment = at[long_enough], segment[long_enough]
    return np.sort(np.concatenate(done)) if done else np.empty(0, np.int64)


class _Scan:
    """Stretches of equal words at a lag, over surviving segments set apart by words that occur nowhere else."""

    def __init__(self, words: np.ndarray):
        self.words = words
        up, _ = powers(len(words) + 1)
        self.up = up
        self.total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * up[:len(words)], out=self.total[1:])

    def _equal(self, a: np.ndarray, lag: np.ndarray, size: np.ndarray) -> np.ndarray:
        first = self.total[a + size] - self.total[a]
        return first * self.up[lag] == self.total[a + lag + size] - self.total[a + lag]

    def _reach(self, at: np.ndarray, lag: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``at`` on (or before it) equal those ``lag`` places later, by bisection."""
        low, high = np.zeros_like(at), most
        while (low < high).any():
            size = (low + high + 1) // 2
            fits = self._equal(at - size if back else at, lag, size)
            low, high = np.where(fits, size, low), np.where(fits, high, size - 1)
        return low

    def everywhere(self, lag: int) -> np.ndarray:
        """Rows of start, length and period of all stretches at one lag that are long enough."""
        same = np.zeros(max(len(self.words) - lag, 0) + 2, np.int8)
        same[1:-1] = self.words[:-lag] == self.words[lag:] if len(self.words) > lag else same[1:-1]
        edge = np.flatnonzero(np.diff(same))
        start, length = edge[::2], edge[1::2] - edge[::2] + lag
        fits = length >= max(MIN_WORDS, 2 * lag)
        return np.stack([start[fits], length[fits], np.full(fits.sum(), lag)], axis=1)

    def around(self, at: np.ndarray, lag: np.ndarray) -> np.ndarray:
        """The same for the stretches that hold the words ``at`` at their ``lag``."""
        before = self._reach(at, lag, at, back=True)
        after = self._reach(at, lag, len(self.words) - at - lag, back=False)
        rows = np.stack([at - before, before + after + lag, lag], axis=1)
        rows = np.unique(rows[rows[:, 1] >= np.maximum(MIN_WORDS, 2 * lag)], axis=0)
        exact = np.array([np.array_equal(self.words[s:s + n - q], self.words[s + q:s + n]) for s, n, q in rows], bool)
        # Should sums of different words ever be equal, the whole lag is compared.
        wrong = [self.everywhere(int(q)) for q in np.unique(rows[~exact, 2])] if len(rows) else []
        return np.concatenate([rows[exact] if len(rows) else rows, *wrong])

    def returning(self, passages: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places at multiples of ``size`` whose passage of that size comes again 2 to 4 sizes on, with those lags.

        A run with such a period holds two equal passages at one of these places.
        """
        order = np.argsort(passages, kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = passages[order][1:] != passages[order][:-1]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(new) - 1
        keys = rank[order] * np.int64(len(passages) + 1) + order
        at = np.arange(0, len(passages), size)
        base = rank[at] * np.int64(len(passages) + 1)
        low = np.searchsorted(keys, base + np.minimum(at + 2 * size, len(passages)))
        high = np.searchsorted(keys, base + np.minimum(at + 4 * size, len(passages)))
        count = high - low
        place = np.repeat(at, count)
        found = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return place, order[found] - place


def _maximal_runs(words: np.ndarray, at: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs among the surviving words, as rows of first word, length and smallest period."""
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (text[at[1:]] != text[at[:-1]])
    segment = np.cumsum(new)
    place = np.arange(len(at)) + segment
    # One word that occurs nowhere else stands before, between and after the segments.
    line = mix(np.arange(len(at) + int(segment[-1]) + 1, dtype=np.uint64) + np.uint64(1 << 40))
    line[place] = words[at]
    origin = np.zeros(len(line), np.int64)
    origin[place] = at
    scan = _Scan(line)
    found = [scan.everywhere(lag) for lag in range(1, SMALL_LAGS)]
    longest, size, passages = int(np.bincount(segment).max()), 1, line
    while 4 * size <= longest:
        if 2 * size >= SMALL_LAGS:
            where, lag = scan.returning(passages, size)
            if len(where):
                # Passages inside a run of a shorter period say nothing new.
                known = np.concatenate(found)
                known = known[known[:, 2] <= size]
                reach = np.zeros(len(line), np.int64)
                np.maximum.at(reach, known[:, 0], known[:, 0] + known[:, 1])
                new = where + lag + size > np.maximum.accumulate(reach)[where]
                found.append(scan.around(where[new], lag[new]))
        passages = mix(passages[:-size] * np.uint64(3) + passages[size:]) if len(passages) > size else passages[:0]
        size *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # One stretch found at several lags has the smallest as its period.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    runs[:, 0] = origin[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, last: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    text = np.searchsorted(offsets, first[kept], side="right") - 1
    change = np.zeros(len(data) + 1, np.int8)
    change[first[kept]] += 1
    change[last[kept] + 1] -= 1
    wanted = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    # The byte after a word is white space if another word of the text follows.
    space = last[kept][:-1][text[1:] == text[:-1]] + 1
    out = data.copy()
    out[space] = 0x20
    wanted[space] = True
    ends = np.concatenate([[0], np.cumsum(wanted, dtype=np.int64)])[offsets]
    texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends), pa.py_buffer(out[wanted]))
    return texts.cast(pa.string())


def _described(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of every text in ``data``."""
    first, last = word_spans(data, offsets)
    base = np.searchsorted(first, offsets)
    runs, dropped = np.empty((0, 3), np.int64), np.zeros(len(first) + 1, np.int64)
    if len(first):
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(base))
        words = span_hashes(data, first, last)
        at = _surviving(words, text)
        if len(at):
            runs = _maximal_runs(words, at, text)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    of = np.searchsorted(base, runs[:, 0], side="right") - 1
    fields = pa.StructArray.from_arrays([pa.array(runs[:, 0] - base[of]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
    per_text = pa.array(np.searchsorted(of, np.arange(len(offsets))).astype(np.int32))
    return pa.ListArray.from_arrays(per_text, fields), _collapsed(data, offsets, first, last, kept)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.large_string()).fill_null("")
        raw = texts.buffers()[2]
        for at, to in blocks(texts):
            offsets = text_offsets(texts)[at:to + 1]
            data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.empty(0, np.uint8)
            runs, collapsed = _described(data, offsets - offsets[0])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, to - at), runs, collapsed], ["id", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every periodic run of words in each text, and the text without the repetitions.

    Words are runs of characters other than space and U+0009-U+000D, compared
    exactly.  A run is a stretch with smallest period q of at least
    ``max(12, 2 * q)`` words that no neighbouring word extends.  The collapsed text
    leaves out each word that some run holds after its first q words, and
    joins the others by one space.  Null, empty and blank texts have no run and
    collapse to nothing; every row is handled by itself, so repeated and null ids
    stay as they are, and other columns are ignored.

    Returns per row ``<id_col>, runs, collapsed``; runs (``start, length, period``,
    in words from 0) are sorted by start, then period.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(_runs, f"id {kind}, runs array<{RUN}>, collapsed string").withColumnRenamed("id", id_col)
