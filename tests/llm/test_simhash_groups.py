"""Fingerprint groups against a comparison of all pairs."""

import itertools
import random
import re

import pytest
import xxhash

from geoslice.llm import simhash_groups
from geoslice.llm.simhash_groups import fingerprint_links, group_by_simhash, simhash


def _plain_simhash(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _classes(keys, linked):
    group = {k: k for k in keys}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k
    for a, b in linked:
        a, b = sorted((top(a), top(b)))
        group[b] = a
    return {k: top(k) for k in keys}


def test_fingerprints_of_odd_and_long_texts(monkeypatch):
    texts = [None, "", " \n\t", "One", "one TWO", "a b c", "Été   x\x1cy z", " ".join(random.Random(1).choices("abcdef", k=3000))]
    assert [simhash(t) for t in texts] == [_plain_simhash(t) for t in texts]
    monkeypatch.setattr(simhash_groups, "BLOCK_BYTES", 7)
    assert [simhash(t) for t in texts] == [_plain_simhash(t) for t in texts]


@pytest.mark.parametrize("crowd", [1000, 0, 3])
def test_links_connect_what_all_pairs_connect(spark, crowd):
    draw = random.Random(5)
    values = {0, 1, 7, 15, (1 << 64) - 1}
    for _ in range(25):
        seed = draw.getrandbits(64)
        values |= {seed ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(14)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    want = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3]
    got = [tuple(r) for r in fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), crowd).collect()]
    assert all(((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3 for a, b in got)
    assert _classes(signed, got) == _classes(signed, want)


def test_groups_equal_all_pairs(spark):
    draw = random.Random(2)
    rows = [(1, None), (2, ""), (3, "one"), (4, "ONE"), (None, "one"), (5, "x y"), (5, "one")]
    for k in range(30):
        base = [f"w{draw.randrange(3000)}" for _ in range(400)]
        for c in range(6):
            copy = list(base)
            copy[draw.randrange(400)] = f"new{c}"
            rows.append((100 + 10 * k + c, " ".join(copy)))
    docs = spark.createDataFrame([(k, t, 1, "f") for k, t in rows], "doc_id long, text string, fp int, component string").repartition(5)
    prints = [_plain_simhash(t) for _, t in rows]
    group = _classes(range(len(rows)), [(a, b) for a, b in itertools.combinations(range(len(rows)), 2) if (prints[a] ^ prints[b]).bit_count() <= 3])
    smallest = {}
    for i, (k, _) in enumerate(rows):
        if k is not None:
            smallest[group[i]] = min(k, smallest.get(group[i], k))
    got = sorted((r.doc_id or 0, r.fp & ((1 << 64) - 1), r.component_id) for r in group_by_simhash(docs).collect())
    assert got == sorted((k or 0, prints[i], smallest[group[i]]) for i, (k, _) in enumerate(rows))


def test_empty_table(spark):
    assert group_by_simhash(spark.createDataFrame([], "doc_id long, text string")).count() == 0
