"""The text-preparation jobs as functions of a session and a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoslice.llm import personal_data, secrets
from geoslice.llm.bin_completion import pack_documents
from geoslice.llm.chunk_fingerprints import fingerprint_documents
from geoslice.llm.cube_mixing import mix_sources
from geoslice.llm.ngram_join import link_groups
from geoslice.llm.page_wrappers import extract_main_text
from geoslice.llm.quality_ratio import held_out_labels, judge_quality, trusted_ids
from geoslice.llm.simhash_groups import group_by_simhash
from geoslice.llm.url_language import host_and_path, judge_urls, seeded_labels
from geoslice.llm.warc_chunks import archive_round_trip

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _joined(spans: Column, end: str = "end") -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s[end])), ",")


def _counts(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Number of spans of each kind, as ``n_<kind>``."""
    def of(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return [of(kind) for kind in kinds]


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates: texts that share three quarters of their five-word shingles."""
    return link_groups(_table(spark, data_dir, "documents"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document, against the texts labelled as good."""
    labels = _table(spark, data_dir, "labels")
    judged = judge_quality(_table(spark, data_dir, "documents"), trusted_ids(labels), held_out=held_out_labels(labels))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "ratio")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: fixed patterns and hard-to-guess credential values."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"), ["doc_id"])
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *_counts(F.col("spans"), secrets.BASE_KINDS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document when the sources are mixed to their target weights."""
    return mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: fixed patterns, and scored spans of further kinds."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"), ["doc_id"])
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select("doc_id", *_counts(F.col("spans"), personal_data.BASE_KINDS),
                        F.sha2(_joined(base, "stop"), 256).alias("base_sha256"), _joined(F.col("spans"), "stop").alias("spans"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page's URL: by rule, else by two character models."""
    pages = _table(spark, data_dir, "pages")
    return judge_urls(pages, seeded_labels(pages), URL_RULES, ["page_id"])


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk fingerprints of every document, and their likeness to an edited text and to the next document."""
    return fingerprint_documents(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What web archives written from the pages say about each page."""
    chunks = archive_round_trip(_table(spark, data_dir, "pages"))
    return chunks.where("last").select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, by the wrapper of its host."""
    pages = _table(spark, data_dir, "pages")
    found = extract_main_text(pages, host_and_path(F.col("url"))[0], ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates: fingerprints that differ in three bits or fewer."""
    grouped = group_by_simhash(_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
