"""Bring existing export folders up to date by writing only the layer files whose features changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslice.functions.digests import bag_digest, json_digest
from geoslice.operators.common import cut_lineage, with_value
from geoslice.operators.features import COLLECTION_FOOTER, COLLECTION_HEADER
from geoslice.operators.files import parse_layer_file_names
from geoslice.sinks.files import write_text_files
from geoslice.session import checkpoint_dir
from geoslice.sources.layer_files import parse_collections


def _stored_layers(files: DataFrame) -> DataFrame:
    """``folder, path`` within it, and ``stored``: the digest of the file's features, null if it is no readable collection."""
    names = parse_layer_file_names(files).where(F.col("is_layer") & ~F.col("combined")).select("path", F.col("run").alias("folder"))
    parsed = parse_collections(files.select("path", "content").join(names, "path"), raw=True) \
        .select("folder", F.expr("substring(path, length(folder) + 2)").alias("path"),
                F.when(F.col("parsed.type") == "FeatureCollection", F.col("parsed.features")).alias("features"))
    # Kept as a value, so that no feature's row carries the file's whole list to answer this later.
    readable = with_value(parsed, "readable", F.col("features").isNotNull())
    # A file without features keeps a row whose digest counts nothing.
    items = readable.select("folder", "path", "readable", F.posexplode_outer("features").alias("at", "item"))
    digests = items.withColumn("d", F.when(F.col("at").isNotNull(), json_digest("item")))
    return digests.groupBy("folder", "path", "readable").agg(bag_digest("d").alias("bag")) \
        .select("folder", "path", F.when(F.col("readable"), F.col("bag")).alias("stored"), F.lit(True).alias("is_stored"))


def update_export_folders(files: DataFrame, features: DataFrame, root: str) -> DataFrame:
    """Write the new and changed layer files of every export folder in ``files`` under ``root``.

    ``files`` is a listing with contents whose paths start with the folder;
    ``features`` are the features of the current layers (``assigned_features``).
    Features are equal if their parsed JSON is, numbers rounded to nine decimals;
    their order doesn't matter, repeats count.

    Returns ``folder, path, status, features`` for every current layer in every folder and
    every other stored layer file.  ``stale``: the catalog lacks it; ``failed``: the layer has malformed
    geometry; ``new``; ``unchanged``; ``changed``.  Only ``new`` and ``changed`` files are written.
    """
    checkpoint_dir(files.sparkSession)
    features = features.select("path", "region_id", "feature", "bad_item")
    current = cut_lineage(features.withColumn("d", json_digest("feature")).groupBy("path")
                          .agg(bag_digest("d").alias("bag"), F.max("bad_item").alias("bad")))
    folders = files.where(F.col("path").contains("/")).select(F.substring_index("path", "/", 1).alias("folder")).distinct()
    # Every folder holds every layer, so this product is the result itself.
    wanted = folders.crossJoin(current)
    status = (F.when(F.col("bag").isNull(), "stale").when(F.col("bad"), "failed").when(F.col("is_stored").isNull(), "new")
              .when(F.col("stored") == F.col("bag"), "unchanged").otherwise("changed"))
    report = cut_lineage(wanted.join(_stored_layers(files), ["folder", "path"], "full")
                         .select("folder", "path", status.alias("status"), F.col("bag.values").alias("features")))
    due = report.where(F.col("status").isin("new", "changed")).select("folder", "path")
    pieces = features.join(due, "path").select(
        F.concat_ws("/", "folder", "path").alias("path"), F.col("region_id").alias("_id"), F.col("feature").alias("piece"))
    write_text_files(pieces, root, ["_id", "piece"], header=COLLECTION_HEADER, sep=",", footer=COLLECTION_FOOTER)
    return report
