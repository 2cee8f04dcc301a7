"""Source mixing and sequence packing: totals, bounds and exact round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from geoslice.llm.bin_completion import _fullest, complete_bins, pack_documents
from geoslice.llm.cube_mixing import mix_sources, source_targets
from geoslice.llm import shingles, token_ids
from geoslice.llm.token_ids import WordTokenizer

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")


def test_targets_stop_at_twice_the_source(spark):
    sizes = spark.createDataFrame([("a", 1000), ("B", 10), ("c", 500), (None, 0), ("é", 90)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # By code point: B 3, a 1, c 2, é 3, null 1; B, é and null stop at their caps, a and c share the rest 1 : 2 up to c's cap.
    assert got == {"B": 20.0, "é": 180.0, None: 0.0, "c": 1000.0, "a": pytest.approx(2400 - 1200)}


def test_mix_meets_targets_and_reruns_agree(spark):
    rows = [(i, "w " * (i * 37 % 90 + 1), f"s{i % 3}" if i % 7 else None, "x") for i in range(9000)] + [(9000, None, "s0", "x"), (9001, "", "s9", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mix_sources(docs).collect()
    taken, target = defaultdict(int), {}
    of = {r[0]: r[2] for r in rows}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[of[r.doc_id]] += r.taken
        target[of[r.doc_id]] = r.target
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 90 for s in target)
    again = mix_sources(docs.repartition(7)).collect()
    assert {r.doc_id: r.taken for r in got} == {r.doc_id: r.taken for r in again}
    assert mix_sources(docs.limit(0)).count() == 0


def test_every_piece_is_used_and_sequences_are_full():
    counts = {10: 3, 7: 5, 5: 4, 3: 9, 1: 2}
    used, sequences = defaultdict(int), 0
    for pattern, times in complete_bins(counts, 10):
        assert sum(size * n for size, n in pattern.items()) <= 10
        sequences += times
        for size, n in pattern.items():
            used[size] += n * times
    assert used == counts and sequences == -(-sum(size * n for size, n in counts.items()) // 10)
    assert complete_bins({}, 10) == []


def _fewest(pieces, capacity):
    """The least number of sequences, from the fewest and then emptiest last one for every subset."""
    best = [(1, 0)] + [(len(pieces) + 1, 0)] * ((1 << len(pieces)) - 1)
    for chosen in range(1 << len(pieces)):
        bins, used = best[chosen]
        for i, size in enumerate(pieces):
            if not chosen >> i & 1:
                after = (bins, used + size) if used + size <= capacity else (bins + 1, size)
                best[chosen | 1 << i] = min(best[chosen | 1 << i], after)
    return best[-1][0]


def test_small_packings_are_the_best_there_are():
    draw = random.Random(8)
    cases = [([3, 5, 8, 10, 10, 10, 16, 16, 19, 19], 30)]
    for _ in range(600):
        capacity = draw.randint(10, 60)
        cases.append(([draw.randint(1, capacity) for _ in range(draw.randint(1, 10))], capacity))
    for pieces, capacity in cases:
        patterns = complete_bins(dict(Counter(pieces)), capacity)
        used = Counter()
        for pattern, times in patterns:
            assert sum(s * n for s, n in pattern.items()) <= capacity
            used.update({s: n * times for s, n in pattern.items()})
        assert used == Counter(pieces)
        assert sum(times for _, times in patterns) == _fewest(pieces, capacity), (pieces, capacity)


def test_the_table_of_sums_fills_best():
    draw = random.Random(9)
    for _ in range(200):
        counts, gap = {draw.randint(2, 40): draw.randint(0, 4) for _ in range(5)}, draw.randint(1, 100)
        chosen = _fullest(gap, counts)
        assert not Counter(chosen) - Counter(counts)
        sums = {0}
        for size, n in counts.items():
            sums |= {s + size * k for s in sums for k in range(n + 1)}
        assert sum(chosen) == max(s for s in sums if s <= gap)


@needs_vocabulary
def test_word_store_gives_the_tokenizers_ids():
    words = WordTokenizer(VOCABULARY)
    texts = ["", " ", "It's THE. É,É.. a|b | c.", "x<|endoftext|>y", "İx ΑΣ, Σ. ,. .", "a\u3000b\u00a0c 12,5", "e\u0301 \u0301 x",
             "ab\u001ccd", "\u001d", "A\u001e. b\u001f c\u0085d"] * 2
    assert list(words.encode_all(pa.array(texts))) == [words._ids(text).tobytes() for text in texts]


@needs_vocabulary
def test_word_store_outlives_its_size(monkeypatch):
    for name in ("MAX_IDS", "MAX_STEMS", "SLOTS"):
        monkeypatch.setattr(token_ids, name, 4)
    monkeypatch.setattr(shingles.blocks, "__defaults__", (20,))
    words = WordTokenizer(VOCABULARY)
    texts = [" ".join(random.Random(k).choices("one two three four five six seven eight nine ten, eleven. Twelve".split(), k=9)) for k in range(40)]
    assert list(words.encode_all(pa.array(texts))) == [words._ids(text).tobytes() for text in texts]


@needs_vocabulary
def test_packing_is_gapless_and_whole(spark):
    rows = [(i, "word " * (i * 13 % 50), "p") for i in range(300)] + [(300, None, "p"), (301, "a b c " * 2000, "p"), (301, "a b c " * 2000, "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string").repartition(4)
    got = pack_documents(docs, VOCABULARY).collect()
    sequences, documents = defaultdict(list), defaultdict(int)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id] += r.length
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert documents[301] == 2 * 6001 and documents[300] == 1 and len(sequences) == -(-sum(documents.values()) // 2048)
    assert next(r for r in got if r.doc_id == 300).ids_crc32 == zlib.crc32(bytes(4))
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0
