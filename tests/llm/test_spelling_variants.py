"""Spelling variants against a comparison of all pairs of words."""

import random
import re

from geoslice.llm.spelling_variants import count_words, group_spellings, one_edit_pairs


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain_groups(counts):
    rows = {}
    for w, n in counts.items():
        near = [v for v in counts if _near(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        rows[w] = (best if best and counts[best] >= 10 * n else None, n, len(near))

    def root(w):
        return root(rows[w][0]) if rows[w][0] else w
    return {w: (form, root(w), n, k, counts.get(form)) for w, (form, n, k) in rows.items()}


def test_variants_equal_all_pairs(spark):
    draw, counts = random.Random(4), {}
    for _ in range(60):
        size = draw.choice([1, 2, 7, 7, 8, 9, 15, 16, 17, 24, 40])
        word = "".join(draw.choice("abé") for _ in range(size))
        counts[word] = draw.choice([3, 500, 70000])
        for _ in range(12):
            i, edit = draw.randrange(len(word) + 1), draw.choice(["", "b", "é", "ab"])
            word = word[:i] + edit + word[i + draw.randint(0, 1):] or "a"
            counts.setdefault(word, draw.choice([2, 2, 30, 300, 4000]))
    words = spark.createDataFrame([(w, n, 0) for w, n in counts.items()] + [(None, 5, 0)], "word string, n long, root int")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(words).collect()}
    assert got == _plain_groups(counts)


def test_repeated_words_no_words_and_no_neighbours(spark):
    rows = spark.createDataFrame([("letters", 2), ("letters", 3), ("numbers", 9)], "word string, n long")
    assert sorted(map(tuple, group_spellings(rows).collect())) == [("letters", None, "letters", 5, 0, None), ("numbers", None, "numbers", 9, 0, None)]
    assert group_spellings(rows.limit(0)).count() == 0
    assert one_edit_pairs(rows.limit(0)).count() == 0


def test_words_of_texts(spark):
    texts = [None, "", "Letters LETTERS letters-lettersé ÀÀÀÀÀÀÀ àààààààÿ", "short ones, ÀÀÀÀÀÀÀ9letters_letterst"] * 2
    plain = {}
    for t in texts:
        for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            w = re.sub("[A-Z]", lambda m: m[0].lower(), w)
            plain[w] = plain.get(w, 0) + (len(w) >= 7)
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    assert {r.word: r.n for r in count_words(docs).collect()} == {w: n for w, n in plain.items() if n >= 2}
