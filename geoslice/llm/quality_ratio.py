"""Quality rules: hashed n-gram likelihood ratio between trusted texts and the whole corpus.

Words and word pairs are hashed into buckets.  Two multinomials over the buckets
are counted: one from trusted texts, one from all.  A text's score is its
log-likelihood ratio under the two, divided by its number of n-grams, so long
and short texts compare.  Text unlike anything trusted scores far below zero.
Everything runs as DataFrame operations; only bucket counts are shuffled.

The number of buckets grows with the corpus, and so does what scores mean: the
threshold is set between labelled texts that the trusted estimate hasn't seen.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoslice.llm.id_filter import rows_among
from geoslice.llm.words import A_WORD, paired_hashes, word_hashes, words_of
from geoslice.operators.common import with_value

# Buckets per square root of the corpus's characters: distinct n-grams grow more slowly than the text.
BUCKET_RATE = 20
# Characters counted by one task at least, unless cores would idle: each task shuffles a count for almost every bucket.
TASK_CHARS = 1 << 28
# Weights are whole thousandths, two bytes each.
WEIGHT_UNIT = 1000
# Texts that stand for the target distribution, at most; ids of this many are broadcast (under 2 MB).
MAX_TRUSTED = 50_000
# Mean log ratio per n-gram below which a text is rejected where no labelled texts tell.
MIN_RATIO = -0.2
# One in so many texts labelled as good is held out from the trusted ones, to set the threshold.
HELD_OUT = 5
# Steps per unit in which ratios are tallied for the threshold.
STEPS = 2000
WINDOW = 8


def _with_words(docs: DataFrame, text_col: str) -> DataFrame:
    return with_value(docs, "_words", words_of(F.col(text_col)))


def _bucket(hashed: Column, buckets: int) -> Column:
    """Bucket of a word or of a pair of neighbours, from its hash."""
    return F.pmod(hashed, F.lit(buckets)).cast("int")


def _held_out(ids: Column) -> Column:
    return F.pmod(F.xxhash64(ids, F.lit("held out")), F.lit(HELD_OUT)) == 0


def trusted_ids(labels: DataFrame, id_col: str = "doc_id", at_most: int = MAX_TRUSTED) -> DataFrame:
    """Ids of texts labelled as good and not held out, ``at_most`` of them, chosen by hash."""
    good = labels.where("quality = 1").where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id")).distinct()
    return good.where(~_held_out(F.col("_id"))).orderBy(F.xxhash64("_id"), "_id").limit(at_most)


def held_out_labels(labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``_id, _good`` of the labelled texts that are never trusted: all bad ones, and the good ones held out."""
    known = labels.where(F.col(id_col).isNotNull() & F.col("quality").isNotNull())
    return known.groupBy(F.col(id_col).alias("_id")).agg((F.max("quality") == 1).alias("_good")).where(~F.col("_good") | _held_out(F.col("_id")))


def bucket_count(docs: DataFrame, text_col: str = "text") -> int:
    """Buckets for a corpus, by its number of characters."""
    chars = docs.agg(F.sum(F.length(text_col).cast("long"))).first()[0]
    return max(math.isqrt(chars or 0) * BUCKET_RATE, 1)


def bucket_weights(docs: DataFrame, trusted: DataFrame, buckets: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row with ``weights``: per bucket, log p(bucket | trusted) - log p(bucket | all texts), in thousandths.

    The trusted estimate is smoothed towards the corpus with the weight of one
    n-gram per bucket, so a bucket without evidence weighs little.
    """
    tasks = max(2 * docs.sparkSession.sparkContext.defaultParallelism, (buckets // BUCKET_RATE) ** 2 // TASK_CHARS)
    marked = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).coalesce(tasks) \
        .join(F.broadcast(trusted.withColumn("_good", F.lit(1))), "_id", "left")
    hashed = with_value(marked, "_hashes", word_hashes(words_of(F.col("_text"))))
    # Each word comes with the next one; the last has none.
    following = F.slice("_hashes", F.lit(2), F.greatest(F.size("_hashes"), F.lit(1)))
    neighbours = hashed.select("_good", F.inline(F.arrays_zip(F.col("_hashes").alias("one"), following.alias("next"))).alias("one", "next"))
    pair = F.when(F.col("next").isNotNull(), _bucket(F.xxhash64("one", "next"), buckets))
    counts = neighbours.select("_good", F.explode(F.array(_bucket(F.col("one"), buckets), pair)).alias("bucket")).where("bucket is not null") \
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count("_good").alias("g"))
    totals = counts.agg(F.sum("n").alias("all_n"), F.sum("g").alias("all_g"))
    share = F.col("n") / F.col("all_n")
    weighted = counts.join(F.broadcast(totals)).select(
        "bucket", F.round(WEIGHT_UNIT * F.log((F.col("g") + buckets * share) / (F.col("all_g") + buckets) / share)).cast("smallint").alias("w"))
    # One row per bucket meets in the last aggregate; missing buckets weigh nothing.
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(weighted, "bucket", "left")
    return every.agg(F.transform(F.sort_array(F.collect_list(F.struct("bucket", F.coalesce("w", F.lit(0).cast("smallint")).alias("w")))),
                                 lambda s: s["w"]).alias("weights"))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows of eight that the text holds twice or more, from the hash of every window."""
    def covered(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(p: Column) -> Column:
            last = F.size(p) - 1
            return F.array_sort(F.transform(F.filter(p, lambda x, k: (
                ((k > 0) & (F.get(p, k - 1)["h"] == x["h"])) | ((k < last) & (F.get(p, k + 1)["h"] == x["h"])))), lambda x: x["i"]))

        at = F.transform(F.array(placed), repeats)[0]
        return F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda s, i: F.struct(
            (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])

    # Only texts with a repeated window pay for the sort.
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(windows))


@contextmanager
def _constant(row: DataFrame) -> Iterator[Column]:
    """The one value of ``row`` as a constant, which rows share instead of each holding a copy.

    Scalar subqueries may not stand inside higher-order functions; the value of
    a session variable may, and tables defined with it keep it when the variable goes.
    """
    spark, name = row.sparkSession, f"constant_{uuid.uuid4().hex}"
    row.createOrReplaceTempView(name)
    spark.sql(f"DECLARE VARIABLE {name} {row.schema[0].dataType.simpleString()}")
    spark.sql(f"SET VARIABLE {name} = (SELECT * FROM {name})")
    spark.catalog.dropTempView(name)
    try:
        yield F.expr(f"session.{name}")
    finally:
        spark.sql(f"DROP TEMPORARY VARIABLE {name}")


def _ratio(weights: Column, buckets: int) -> Column:
    """Mean weight of the n-grams in ``_hashes`` and ``_pairs``; zero without any."""
    def total(w: Column, hashes: str) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda s, h: s + F.get(w, _bucket(h, buckets)))
    score = total(weights, "_hashes") + total(weights, "_pairs")
    return F.when(F.size("_hashes") > 0, score / (WEIGHT_UNIT * (2 * F.size("_hashes") - 1))).otherwise(0.0)


def _with_hashes(rows: DataFrame) -> DataFrame:
    """``rows`` with the hashes of ``_words`` and of pairs of neighbours."""
    return with_value(with_value(rows, "_hashes", word_hashes(F.col("_words"))), "_pairs", paired_hashes(F.col("_hashes"), 1))


def ratio_threshold(docs: DataFrame, held_out: DataFrame, weights: Column, buckets: int,
                    id_col: str = "doc_id", text_col: str = "text") -> float | None:
    """The ratio that parts ``held_out`` texts best: the sum of both classes' error rates is smallest.

    Among equals it is the middle one.  Texts under 20 words have no say, and
    without texts of both classes there is no threshold.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    known = rows_among(texts, held_out.select("_id"), "_id").join(held_out, "_id")
    scored = _with_hashes(_with_words(known, "_text").where(F.size("_words") >= 20)).select("_good", _ratio(weights, buckets).alias("ratio"))
    tally = scored.groupBy(F.floor(F.col("ratio") * STEPS).alias("step")) \
        .agg(F.count_if("_good").alias("good"), F.count_if(~F.col("_good")).alias("bad")).orderBy("step").collect()
    all_good, all_bad = sum(r.good for r in tally), sum(r.bad for r in tally)
    if not all_good or not all_bad:
        return None
    # A threshold lies below all ratios, or midway between two neighbouring steps in use.
    lost, caught, options = 0, 0, [(0, tally[0].step / STEPS)]
    for row, after in zip(tally, tally[1:] + tally[-1:]):
        lost, caught = lost + row.good, caught + row.bad
        options.append((lost * all_bad - caught * all_good, (row.step + 1 + max(after.step, row.step + 1)) / 2 / STEPS))
    least = min(options)[0]
    best = [at for errors, at in options if errors == least]
    return best[len(best) // 2]


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_ratio: float = MIN_RATIO, held_out: DataFrame | None = None) -> DataFrame:
    """``docs`` with counts, ``ratio`` and the verdict ``kept``; all input columns stay.

    Added: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``ratio``, ``base_failed``, ``kept`` (they replace
    columns of the same names).  A text fails the base rule with fewer than 20
    words or with over 30% of its words in repeated windows; others are kept if
    their ratio reaches the threshold that parts the ``held_out`` texts, or
    ``min_ratio`` without held-out texts of both classes.  Null and empty texts
    have no words and fail.  Repeated rows are judged alike, ties at the
    threshold are kept, and without trusted texts every ratio is zero.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "base_failed", "kept"]
    rest = [c for c in docs.columns if c not in names]
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.col("_words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(A_WORD))
    paired = _with_hashes(_with_words(docs.select(*rest), text_col))
    windows = with_value(with_value(paired, "_fours", paired_hashes(F.col("_pairs"), 2)), "_windows", paired_hashes(F.col("_fours"), 4))
    buckets = bucket_count(docs, text_col)
    with _constant(bucket_weights(docs, trusted, buckets, id_col, text_col)) as weights:
        found = None if held_out is None else ratio_threshold(docs, held_out, weights, buckets, id_col, text_col)
        measured = windows.select(
            *rest, F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
            _repeated_words(F.col("_windows")).cast("long").alias("n_repeat_words"),
            _ratio(weights, buckets).alias("ratio"))
    min_ratio = min_ratio if found is None else found
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed) \
        .withColumn("kept", ~F.col("base_failed") & (F.round("ratio", 9) >= min_ratio))
