"""Periodic runs against a search of every stretch and period in plain Python."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

import numpy as np
import pyarrow as pa

from geoslice.llm.periodic_runs import _runs, find_periodic_runs


def _plain(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    runs = sorted((s, length, q) for (s, length), q in found.items())
    gone = {k for s, length, q in runs for k in range(s + q, s + length)}
    return runs, " ".join(w for k, w in enumerate(words) if k not in gone)


def _found(texts):
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts, pa.string())], ["id", "text"])
    return [([tuple(r.values()) for r in runs], text) for b in _runs([batch])
            for runs, text in zip(b.column(1).to_pylist(), b.column(2).to_pylist())]


def _compare(texts):
    sorted_by_period = lambda x: (sorted(x[0], key=lambda r: (r[0], r[2])), x[1])
    assert _found(texts) == [sorted_by_period(_plain(t)) for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab \n", max_size=120), min_size=1, max_size=6))
def test_two_letters(texts):
    _compare([" ".join(t) for t in texts])


def test_long_periods_nested_runs_and_thue_morse_words():
    draw, texts = random.Random(3), []
    for k in range(150):
        base = [draw.choice("abcdefg"[:draw.randint(1, 7)]) for _ in range(draw.randint(1, 90))]
        inner = base * draw.randint(1, 5) + base[:draw.randint(0, len(base))]
        tail = [draw.choice("abxyz") for _ in range(draw.randint(0, 30))]
        texts.append(" ".join(tail + inner + tail[::-1] + inner[:len(inner) // 2] * draw.randint(0, 3)))
    texts.append(" ".join("ab"[k.bit_count() % 2] for k in range(3000)) + " ab" * 40)
    texts += [" ".join(["x"] * 2000), " ".join((["x"] * 150 + ["y"]) * 6), None, "", " \n ", "é " * 13 + "\x1c"]
    _compare(texts)


def test_equal_sums_of_different_words_are_noticed(monkeypatch):
    import geoslice.llm.periodic_runs as module
    monkeypatch.setattr(module._Scan, "_equal", lambda self, a, lag, size: np.ones(len(a), bool))
    _compare([" ".join(map(str, [*range(20), *range(20), 5, *range(20), *range(20)]))])


def test_rows_of_a_table(spark):
    loop = " ".join("one two three four five".split() * 4)
    rows = [(1, f"so {loop} end"), (1, f"so {loop} end"), (None, loop), (3, None)]
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id int, text string, runs int")
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in find_periodic_runs(docs).collect())
    once = "one two three four five"
    assert got == [(0, [(0, 20, 5)], once), (1, [(1, 20, 5)], f"so {once} end"), (1, [(1, 20, 5)], f"so {once} end"), (3, [], "")]
    assert find_periodic_runs(docs.limit(0)).count() == 0
