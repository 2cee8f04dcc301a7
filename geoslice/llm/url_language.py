"""URL filters: rules by host and path, and two character language models for all other URLs.

One variable-order Markov model is trained on accepted URLs, one on rejected
ones.  A URL's score is the difference of its log-likelihoods per character.
The threshold is calibrated on labelled URLs that the models haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoslice.llm.shingles import mix

ORDER = 4
# Hashed counts per order and class; the whole model has (ORDER + 1) * 2 * CELLS numbers, whatever the corpus.
CELLS = 1 << 16
# Weight of the shorter context in the estimate from the next longer one.
PRIOR = 2.0
BINS = 4000
# Words in a host or path that mark a URL as unwanted, for training.
UNWANTED = ("casino", "bets", "betting", "poker", "adult", "porn", "xxx", "escort", "pills", "viagra", "spam", "ads-", "payday")

_PLACE = np.random.default_rng(7).integers(1, 1 << 63, ORDER + 1, dtype=np.uint64) | np.uint64(1)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for a url without ``://``."""
    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (like ``example.com/de/``) that fits host or parent domain and start of path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, rest = rule.partition("/")
        found = F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + rest), F.lit(rule)).otherwise(found)
    return found


def _grams(urls: list[str | None]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Cells of the grams of 1 to ORDER + 1 characters that end at each place; which places are real; whose they are."""
    raw = [(u or "").lower().encode() for u in urls]
    data = np.frombuffer(b"".join(b"\2" * ORDER + u + b"\3" for u in raw), np.uint8).astype(np.uint64)
    sizes = np.array([len(u) + ORDER + 1 for u in raw])
    owner = np.repeat(np.arange(len(raw)), sizes)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    total, cells = np.zeros(len(data), np.uint64), []
    for k in range(ORDER + 1):
        total[k:] += (data[:len(data) - k] + np.uint64(1)) * _PLACE[k]
        cells.append((mix(total + np.uint64(k)) % np.uint64(CELLS)).astype(np.int64))
    return cells, place, owner


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, ORDER + 1, CELLS), np.int64)
    for batch in batches:
        cells, place, owner = _grams(batch.column(0).to_pylist())
        wanted = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)[owner]
        seen = place >= ORDER - 1  # the last padding place too: it is the context of the first character
        for k, c in enumerate(cells):
            for label in (0, 1):
                counts[label, k] += np.bincount(c[seen & (wanted == label)], minlength=CELLS)
    label, order, cell = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(label.astype(np.int32)), pa.array(order.astype(np.int32)), pa.array(cell.astype(np.int32)),
                                      pa.array(counts[label, order, cell])], ["label", "order", "cell", "n"])


class UrlModels:
    """Smoothed character models of rejected (0) and accepted (1) URLs."""

    def __init__(self, counts: pd.DataFrame):
        self.counts = np.zeros((2, ORDER + 1, CELLS))
        self.counts[counts["label"], counts["order"], counts["cell"]] = counts["n"]

    def scores(self, urls: list[str | None]) -> np.ndarray:
        """Per URL, log p(accepted) - log p(rejected), divided by its characters and end."""
        cells, place, owner = _grams(urls)
        at = np.flatnonzero(place >= ORDER)
        logs = []
        for counts in self.counts:
            p = (counts[0][cells[0][at]] + 0.5) / (counts[0].sum() + 128)
            for k in range(1, ORDER + 1):
                # An unseen context adds nothing, so the order used varies with what was seen.
                p = (counts[k][cells[k][at]] + PRIOR * p) / (np.maximum(counts[k - 1][cells[k - 1][at - 1]], counts[k][cells[k][at]]) + PRIOR)
            logs.append(np.log(p))
        size = np.bincount(owner[at], minlength=len(urls))
        return np.bincount(owner[at], logs[1] - logs[0], minlength=len(urls)) / size


def train_url_models(labelled: DataFrame) -> tuple[UrlModels, float]:
    """Models and threshold from ``url, accepted`` rows; a fifth of the URLs, by hash, only sets the threshold.

    The threshold balances the errors of both classes, halfway between the
    scores around it.  With one class only, every URL is accepted.
    """
    known = labelled.where("url is not null and accepted is not null").select("url", "accepted")
    held = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    counts = known.where(~held).mapInArrow(_count, "label int, order int, cell int, n long") \
        .groupBy("label", "order", "cell").agg(F.sum("n").alias("n")).toPandas()
    models = UrlModels(counts)
    shared = known.sparkSession.sparkContext.broadcast(models)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.clip((shared.value.scores(batch.column(0).to_pylist()) + 10) / 20 * BINS, 0, BINS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(places), batch.column(1)], ["bin", "accepted"])

    tallied = known.where(held).mapInArrow(tally, "bin int, accepted boolean").groupBy("bin", "accepted").count().toPandas()
    table = np.zeros((2, BINS))
    table[tallied["accepted"].astype(int), tallied["bin"]] = tallied["count"]
    if not table.sum(axis=1).all():
        return models, -np.inf
    errors = np.concatenate([[0], np.cumsum(table[1])]) / table[1].sum() + 1 - np.concatenate([[0], np.cumsum(table[0])]) / table[0].sum()
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    return models, float((best[0] + best[-1]) / 2 / BINS * 20 - 10)


def seeded_labels(pages: DataFrame, url_col: str = "url", unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """``url, accepted`` for training: URLs with one of the ``unwanted`` words are rejected."""
    low = F.lower(F.col(url_col))
    return pages.select(F.col(url_col).alias("url"), (~low.rlike("|".join(unwanted))).alias("accepted"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], keep: list[str], url_col: str = "url") -> DataFrame:
    """Columns ``keep``, then ``host, path, rule, verdict, score`` for every row.

    ``rules`` maps a host and path to ``allow`` or ``block``; the longest that
    fits decides, else the models do.  Null, empty and odd URLs get a score like
    any other text; repeated URLs are judged alike.
    """
    models, threshold = train_url_models(labelled)
    shared = pages.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def score(urls: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(urls.tolist()))

    host, path = host_and_path(F.col(url_col))
    judged = pages.select(*keep, host.alias("host"), path.alias("path"), score(F.coalesce(url_col, F.lit(""))).alias("score"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    return judged.select(*keep, "host", "path", "rule", verdict.alias("verdict"), "score")
