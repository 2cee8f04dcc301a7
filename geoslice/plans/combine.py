"""Combine layer files already on disk into one file per export folder and slug."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslice.operators.common import cut_lineage
from geoslice.operators.crs import crs_name, crs_status
from geoslice.operators.files import parse_layer_file_names
from geoslice.plans.export import COMBINED_HEADER
from geoslice.operators.features import COLLECTION_FOOTER
from geoslice.session import checkpoint_dir
from geoslice.sinks.files import write_text_files
from geoslice.sources.layer_files import parse_collections


def combine_layer_files(files: DataFrame, root: str) -> DataFrame:
    """Write ``run/all/{slug}.geo.json`` for every export folder and exact slug; report each.

    Layer files are ``run/{code}/{slug}-{start}-{end}.geo.json`` outside
    ``all/``; ``port`` never takes ``port-terminal``.  Features are copied as
    written (their JSON text is not re-encoded), across countries and slices,
    without de-duplication, in (file, position) order.  Files that are empty,
    unparseable or have ``"features": null`` contribute nothing and are counted
    as bad; a slug whose files are all bad is reported ``failed``.

    The combined file is labelled EPSG:4326 without moving any coordinate.  So if one of
    its files declares another system, it is not written: its status is ``failed``, and ``error``
    names the file and its system.
    """
    checkpoint_dir(files.sparkSession)
    names = parse_layer_file_names(files).where(F.col("is_layer") & ~F.col("combined")) \
        .select("path", "run", "slug")
    layer = parse_collections(files.join(names, "path"), raw=True) \
        .withColumn("out", F.concat("run", F.lit("/all/"), "slug", F.lit(".geo.json"))) \
        .withColumn("good", F.col("parsed.features").isNotNull())
    other = F.when(F.col("good") & (crs_status(F.col("parsed.crs")) == "conflict"),
                   F.concat("path", F.lit(" declares "), F.coalesce(crs_name(F.col("parsed.crs")), F.lit("an unnamed system"))))
    counts = cut_lineage(layer.groupBy("out")
                         .agg(F.count(F.when(F.col("good"), 1)).cast("int").alias("files"),
                              F.count(F.when(~F.col("good"), 1)).cast("int").alias("bad_files"), F.min(other).alias("error")))
    layer = layer.join(counts.where("error is not null").select("out"), "out", "left_anti")
    pieces = (layer.where("good")
              .select("out", "path", F.posexplode("parsed.features").alias("i", "piece"))
              .select(F.col("out").alias("path"), F.col("path").alias("_src"), "i", "piece"))
    # A row without a piece makes the file also where all lists of features are empty.
    every = layer.where("good").select(F.col("out").alias("path"), F.lit(None).cast("string").alias("_src"),
                                       F.lit(None).cast("int").alias("i"), F.lit(None).cast("string").alias("piece")).distinct()
    written = write_text_files(pieces.unionByName(every), root, ["_src", "i"], header=COMBINED_HEADER, sep=",",
                               footer=COLLECTION_FOOTER)
    return (counts.withColumnRenamed("out", "path").join(written.select("path", "items", "status"), "path", "left")
            .select("path", "files", "bad_files", F.coalesce("items", F.lit(0)).cast("long").alias("features"),
                    F.when((F.col("files") > 0) & F.col("error").isNull(), F.coalesce("status", F.lit("written")))
                    .otherwise("failed").alias("status"), "error"))
