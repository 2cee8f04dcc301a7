"""Near-duplicate groups and quality rules against plain Python on small texts, odd ones included."""

import itertools
import os
import random
import re

import pytest

from geoslice.llm import ngram_join
from geoslice.llm.ngram_join import _suffix_fits, link_groups
from geoslice.llm.quality_ratio import judge_quality
from geoslice.llm.queries import judged_documents
from geoslice.operators.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def _text(*numbers):
    return " ".join(WORDS[n % 400] + str(n // 400) for n in numbers)


def _groups(rows, percent=75):
    sets = {}
    for key, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {k: k for k in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a] | sets[b])):
                group[a] = group[b] = min(group[a], group[b])
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_groups_equal_brute_force(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one TWO"), (6, "one two three")]
    rows += [(10 + k, _text(*range(k, k + 60))) for k in range(0, 40, 2)]       # a chain of windows, each near the next
    rows += [(100 + k, _text(*range(1000, 1080)) + f" tail{k}") for k in range(30)]  # copies with one word changed
    rows += [(200, _text(*range(1000, 1080)) + " tail3"), (201, _text(*range(5000, 5100)))]
    rows += [(300 + k, _text(*range(2000, 2055), *range(9000 + 50 * k, 9018 + 50 * k))) for k in range(12)]  # a shared passage only
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in rows], "doc_id long, text string, key string, n int").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_groups(docs).collect()}
    assert got == _groups(rows)


def test_no_short_text_is_missed(spark):
    rows = []
    for k in range(2000):
        words = [f"{k}x{i}" for i in range(14)]
        rows += [(4 * k + c, " ".join(words[:12 + 2 * (c // 2)])) for c in range(4)]  # two copies each of 8 and 10 shingles
    got = link_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r for r in got if r.component_id != r.doc_id // 4 * 4] == []


def test_copies_of_rows_without_an_id_and_of_repeated_ids(spark):
    rows, want = [], []
    for k in range(60):
        text, other = _text(*range(100 * k, 100 * k + 60)), _text(*range(50000 + 100 * k, 50000 + 100 * k + 60))
        # Each id comes with two texts, each of which has a near copy elsewhere, one of them without an id.
        rows += [(1000 + k, text), (1000 + k, other), (k, text + " more"), (None, other + " more")]
        want += [(1000 + k, k), (1000 + k, 1000 + k), (k, k), (-1, 1000 + k)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.component_id) for r in link_groups(docs).collect()) == sorted(want)


def test_huge_sets_are_not_told_apart_by_full_classes(spark):
    full = spark.createDataFrame([(12_000_000, 12_000_000, [32767] * 256, [32767] * 256), (900, 900, [3] * 256, [1] * 256)],
                                 "na long, nb long, ca array<smallint>, cb array<smallint>")
    assert [r[0] for r in full.select(_suffix_fits(75)).collect()] == [True, False]


def test_groups_of_empty_and_repeated_rows(spark):
    assert link_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (9, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in link_groups(rows).collect()) == [(0, 7), (7, 7), (7, 7), (9, 9)]


@pytest.fixture(scope="module")
def judged(spark):
    good = [(k, _text(*random.Random(k).choices(range(90), k=1500))) for k in range(40)]
    junk = [(100 + k, " ".join(f"zz{i}##" for i in random.Random(k).choices(range(50), k=300))) for k in range(10)]
    loop = "a b c d e f g h "
    odd = [(200, None), (201, ""), (202, "few words"), (203, loop * 30), (204, _text(*range(60)) + "\nsame line\n\nsame line\n \n")]
    docs = spark.createDataFrame([(k, t, 1.0, "z") for k, t in good + junk + odd], "doc_id long, text string, ratio double, bucket string")
    trusted = spark.createDataFrame([(k,) for k in range(20)], "_id long")
    return {r.doc_id: r for r in judge_quality(docs, trusted).collect()}


def test_text_unlike_the_trusted_is_rejected(judged):
    assert all(judged[k].kept for k in range(40))
    assert not any(judged[100 + k].kept or judged[100 + k].base_failed for k in range(10))
    assert judged[0].bucket == "z"


def test_larger_tables_are_judged_as_well(spark, data_root):
    for size in ("sf0.01", "sf0.1"):
        folder = os.path.join(data_root, size)
        labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").distinct()
        kept = {(r.quality, r.kept): r["count"] for r in judged_documents(spark, folder).join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
        assert kept.get((0, True), 0) <= 0.04 * kept[0, False], (size, kept)
        assert kept.get((1, False), 0) <= 0.04 * kept[1, True], (size, kept)


def test_counts_of_odd_texts(judged):
    counts = lambda k: tuple(judged[k][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
    assert counts(200) == counts(201) == (0, 0, 0, 0, 0, True)
    assert counts(202) == (2, 8, 0, 0, 0, True)
    assert counts(203) == (240, 240, 0, 0, 240, True)
    assert counts(204)[3:] == (1, 0, False)
    assert judged[100].n_symbols == 600


def test_components_are_sought_twice_however_many_leaders(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(ngram_join, "connected_components", lambda *a: calls.append(a) or connected_components(*a))
    rows = [(k, _text(*range(1000, 1080)) + f" tail{k}") for k in range(6)]
    found = link_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and len(calls) == 2
