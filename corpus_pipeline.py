"""Prepare a corpus for training: drop poor text and near duplicates, hide secrets, mix the sources, pack sequences.

Every stage is a function of ``(spark, docs, sf_dir)``.  Its result is written as
Parquet in the shared checkpoint folder and read again as the next stage's
``docs``, so a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoslice.llm.bin_completion import pack_documents
from geoslice.llm.cube_mixing import mix_sources
from geoslice.llm.id_filter import rows_except
from geoslice.llm.ngram_join import link_groups
from geoslice.llm.quality_ratio import held_out_labels, judge_quality, trusted_ids
from geoslice.llm.secrets import without_secrets
from geoslice.operators.common import cut_lineage
from geoslice.session import checkpoint_dir


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and the name of that column.

    Ids may be null or repeated; the numbers follow the files that a stage reads, and so are the same each time.
    """
    name = f"row_{uuid.uuid4().hex}"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; null and empty texts go, repeated rows stay or go together."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    # Other columns stand aside under neutral names, since the verdict adds some of its own.
    aside = {c: f"column{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    judged = judge_quality(docs.withColumnsRenamed(aside), trusted_ids(labels), held_out=held_out_labels(labels))
    return judged.where("kept").select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, repeated rows included.

    Each row counts by its own text, whatever its id; null and empty texts are no duplicates of each other.
    """
    rows, number = _numbered(docs)
    extra = cut_lineage(link_groups(rows, id_col=number).where(F.col(number) != F.col("component_id")).select(number))
    return rows_except(rows, extra, number).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; a null text stays null."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; repeated rows are drawn one by one, and texts without words are left out."""
    rows, number = _numbered(docs)
    taken = mix_sources(rows, id_col=number).where("copies > 0").select(number, F.explode(F.expr("array_repeat(1, cast(copies as int))")))
    return rows.join(taken.select(number), number).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", hide_secrets),
    ("source mixing", mix_to_targets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
