"""Group spelling variants: words one letter apart, found by walking a trie held as a table of edges.

A word is cut into blocks of about three letters.  Where two words are one
edit apart, they agree before and after one of these blocks, so each block
hangs in a trie whose root stands for the text around it, which few words share.  States of (word, position,
node, edits) start at the root and are joined with the edges level by level: a
state follows the edge with its next letter, or spends its one edit on another
letter or an inserted one.  States that end at the end of a word with one edit
spent are neighbours.  A node has few edges and a block few letters, so
the states of a word stay few however many words share a root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoslice.operators.common import cut_lineage, save_and_reread
from geoslice.session import checkpoint_dir

LETTERS = "A-Za-z\\u00C0-\\u00FF"
MIN_LETTERS = 7
MIN_COUNT = 2
BLOCK_LETTERS = 3
# A form is at least this many times as frequent as its variants.
FORM_RATIO = 10


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: runs of letters (A-Z, a-z, U+00C0-U+00FF) of whole texts with A-Z lower-cased, and how often they come.

    Words with fewer than ``min_letters`` letters or ``min_count`` occurrences are left out; a null text has none.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{min_letters},}}"), 0)).alias("run"))
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # Spellings are counted first, so that only distinct ones are lower-cased.
    return runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).groupBy(lower.alias("word")).agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= min_count)


def _blocks(words: DataFrame) -> DataFrame:
    """Each word's blocks: ``id, root, middle, own``.

    ``own`` blocks are those that the word walks from.  The others are the blocks of a word one letter
    shorter, with the letter more in the middle, for that word to find.
    """
    cuts = F.array(*[F.struct((F.length("word") - more).alias("size"), F.lit(more).alias("more")) for more in (0, 1)])
    # Blocks of very long words grow with the cube root, since each block reads the whole word and each letter takes a level.
    count = F.greatest(F.lit(2), F.ceil(F.col("size") / F.greatest(F.lit(BLOCK_LETTERS), F.ceil(F.cbrt("size")))).cast("int"))
    split = words.select("id", "word", F.inline(cuts)).where("size > 0").withColumn("count", count) \
        .select("*", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("k"))
    start = F.floor(F.col("k") * F.col("size") / F.col("count")).cast("int")
    end = F.floor((F.col("k") + 1) * F.col("size") / F.col("count")).cast("int") + F.col("more")
    word = F.col("word")
    before, after = F.substring(word, F.lit(1), start), F.substring(word, end + 1, F.length(word))
    return split.select("id", F.xxhash64(before, after).alias("root"), F.substring(word, start + 1, end - start).alias("middle"),
                        (F.col("more") == 0).alias("own"))


def _node(letters: Column) -> Column:
    return F.xxhash64("root", letters)


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """All pairs ``a, b`` of the distinct, non-null ``word``s that differ by one inserted, deleted or replaced letter, both ways round."""
    named = words.select(F.xxhash64("word").alias("id"), "word")
    blocks = _blocks(named)
    # A trie is of use where a word walks in it and another word hangs.
    shared = blocks.groupBy("root").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.max("own").alias("walked")) \
        .where("low <> high and walked").select("root")
    blocks = save_and_reread(blocks.join(shared, "root"))
    step = blocks.select("root", "middle").where("middle <> ''").distinct() \
        .select("root", "middle", F.explode(F.sequence(F.lit(1), F.length("middle"))).alias("i"))
    # An edge also knows a letter that comes after it ('' at the end of a block), so that dead ends are never entered.
    edges = save_and_reread(step.select(
        _node(F.substring("middle", F.lit(1), F.col("i") - 1)).alias("node"), F.substring("middle", F.col("i"), F.lit(1)).alias("letter"),
        _node(F.substring("middle", F.lit(1), F.col("i"))).alias("child"), F.substring("middle", F.col("i") + 1, F.lit(1)).alias("then")).distinct())
    ends = blocks.select(_node(F.col("middle")).alias("node"), F.col("id").alias("b"))

    states = blocks.where("own").select(F.col("id").alias("a"), "middle", F.lit(0).alias("at"), _node(F.lit("")).alias("node"), F.lit(0).alias("edits"))
    here, after = F.substring("middle", F.col("at") + 1, F.lit(1)), F.substring("middle", F.col("at") + 2, F.lit(1))
    untouched, letter, then = F.col("edits") == 0, F.col("letter"), F.col("then")
    moves = [
        ((letter == here) & (then == after), F.col("at") + 1, F.col("edits")),
        (untouched & (here != "") & (letter != here) & (then == after), F.col("at") + 1, F.lit(1)),
        (untouched & (then == here), F.col("at"), F.lit(1)),
    ]
    options = F.array_compact(F.array(*[F.when(may, F.struct(at.alias("at"), edits.alias("edits"))) for may, at, edits in moves]))
    found = None
    while states.limit(1).count():
        stepped = states.join(edges, "node").where(moves[0][0] | moves[1][0] | moves[2][0]).withColumn("options", options)
        states = save_and_reread(stepped.select("a", "middle", F.col("child").alias("node"), F.inline("options")))
        over = (F.col("edits") == 1) & (F.col("at") == F.length("middle"))
        done = states.where(over).select("a", "node")
        found = done if found is None else found.unionByName(done)
        states = states.where(~over)
    if found is None:
        return words.select(F.col("word").alias("a"), F.col("word").alias("b")).limit(0)
    one_way = found.join(ends, "node").where("a <> b").select("a", "b")
    both = one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    # Numbers stand for words on the way; the words themselves decide.
    return both.join(named.toDF("a", "word_a"), "a").join(named.toDF("b", "word_b"), "b") \
        .where(F.levenshtein("word_a", "word_b", 1) == 1).select(F.col("word_a").alias("a"), F.col("word_b").alias("b"))


def group_spellings(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Map each word to the far more frequent word that it is probably a misspelling of.

    ``words`` holds ``word, n``; null words are ignored and the counts of repeated ones
    added up.  Two words are near if one inserted, deleted or replaced letter tells
    them apart.  ``form`` is the most frequent near word (ties: the first in code-point
    order) if at least ``ratio`` times as frequent, else null; ``root`` is where following forms ends,
    the word itself if it has none.

    Returns ``word, form, root, n, n_near, form_n``, one row per word.
    """
    checkpoint_dir(words.sparkSession)
    words = cut_lineage(words.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")))
    near = one_edit_pairs(words.select("word")).join(words.toDF("b", "n"), "b").groupBy(F.col("a").alias("word")) \
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), F.col("b").alias("word"))).alias("best"))
    joined = words.join(near, "word", "left")
    is_form = -F.col("best.n") >= ratio * F.col("n")
    formed = cut_lineage(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                       F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")))
    # Each round doubles the steps taken; counts grow with every step, so there are few.
    ahead = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.join(ahead.toDF("root", "next"), "root", "left") \
            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        further = cut_lineage(further)
        ahead = further.drop("moved")
        if not further.where("moved").limit(1).count():
            break
    return formed.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
