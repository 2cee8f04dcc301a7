"""From sliced rows to GeoJSON features placed on their output paths."""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoslice.functions import geojson as G
from geoslice.functions.geojson import with_geometry_check
from geoslice.functions.text_runs import joined, runs
from geoslice.operators.common import broadcast_if_bounded, with_value
from geoslice.schema import FEATURE_PROPERTIES, LAYER_ROW_COLUMNS

LAYER_KEYS = ["country", "node_type_slug", "year_start", "year_end"]
COLLECTION_HEADER = '{"type":"FeatureCollection","features":['
COLLECTION_FOOTER = "]}"


def quarantine_bad_geometry(regions: DataFrame) -> DataFrame:
    """Source rows whose geometry text is not a valid GeoJSON geometry, with the reason."""
    return (with_geometry_check(regions).where(F.col("geometry_problem").isNotNull())
            .select("region_id", "country", "node_type_slug", "year_start", "year_end", "geometry",
                    F.col("geometry_problem").alias("reason")))


def split_bad_geometry(regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that continue, rows set aside with a ``reason``); one parse serves both."""
    checked = with_geometry_check(regions).drop("_g")
    good = checked.where(F.col("geometry_problem").isNull()).drop("geometry_problem")
    bad = checked.where(F.col("geometry_problem").isNotNull()) \
        .withColumnRenamed("geometry_problem", "reason")
    return good, bad


def normalize_geometry(regions: DataFrame, digits: int = 9) -> DataFrame:
    """Per source row: validity, GeoJSON type and the geometry re-emitted with ``digits`` decimals."""
    checked = with_geometry_check(regions)
    valid = F.col("geometry_problem").isNull()
    has = F.col("geometry").isNotNull() & valid
    checked = G.with_rewritten_geometry(checked, "_g", "_norm", digits=digits, when=has)
    return checked.select(
        "region_id", valid.alias("valid"),
        F.when(has, G.geometry_type(F.col("_g"))).alias("geometry_type"),
        F.col("_norm").alias("geometry"))


def feature_text(id_col: Column, geometry_json: Column, props: list[tuple[str, Column]]) -> Column:
    """A GeoJSON Feature as JSON text: id, type, geometry (embedded as is) and properties.

    Properties keep every key, nulls included, and text stays unescaped
    Unicode; the geometry text is spliced in, so it is not parsed again.
    """
    head = F.to_json(F.struct(id_col.alias("id"), F.lit("Feature").alias("type")),
                     {"ignoreNullFields": "false"})
    properties = F.to_json(F.struct(*[c.alias(n) for n, c in props]), {"ignoreNullFields": "false"})
    # ``head`` is {"id":...,"type":"Feature"}; drop its closing brace and continue the object.
    return F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(',"geometry":'),
                    F.coalesce(geometry_json, F.lit("null")), F.lit(',"properties":'), properties,
                    F.lit("}"))


CHECKED_GEOMETRY = ("geometry_problem",)


def with_checked_geometry(regions: DataFrame, digits: int = 9) -> DataFrame:
    """Validate and normalise each source row's geometry once, before rows are sliced and copied.

    ``geometry`` becomes the normalised text where it is valid and stays the
    raw text where it is not (so null-ness is unchanged), and
    ``geometry_problem`` says why; pass ``CHECKED_GEOMETRY`` as ``carry``
    through the slicing so features reuse the work and only one copy of the
    text travels through the joins.
    """
    checked = G.with_rewritten_geometry(with_geometry_check(regions), "_g", "_norm", digits=digits,
                                        when=F.col("geometry_problem").isNull())
    return checked.withColumn("geometry", F.coalesce(F.col("_norm"), F.col("geometry"))).drop("_g", "_norm")


def _features(sliced: DataFrame, digits: int = 9) -> DataFrame:
    if "geometry_problem" in sliced.columns:
        checked = sliced
        geometry = F.when(F.col("geometry_problem").isNull(), F.col("geometry"))
    else:
        checked = G.with_rewritten_geometry(with_geometry_check(sliced), "_g", "_norm", digits=digits,
                                            when=F.col("geometry_problem").isNull())
        geometry = F.col("_norm")
    props = [(n, F.col(n)) for n in FEATURE_PROPERTIES]
    return checked.withColumn("feature", feature_text(F.col("region_id"), geometry, props))


def to_features(sliced: DataFrame, digits: int = 9) -> DataFrame:
    """One Feature per sliced row with valid (or no) geometry."""
    feats = _features(sliced, digits).where(F.col("geometry_problem").isNull())
    return feats.select("region_id", "country", "node_type_slug", "year_start", "year_end", "feature")


def layer_keys(paths: DataFrame) -> DataFrame:
    """Distinct (country, slug, slice, path) of a catalog with paths, counted for broadcast.

    A layer carried by two catalog rows with the same path (two levels or
    labels) appears once, so its features are not doubled.
    """
    keys = paths.select(*LAYER_KEYS, F.col("endpoint_geojson").alias("path")).distinct()
    return broadcast_if_bounded(keys)


def assign_layers(sliced: DataFrame, paths: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every sliced row once per output path its layer is written to, for all layers at once.

    Slices of a group are disjoint, so slice containment reduces to equality of
    the slice years; the layer keys are small and broadcast.
    """
    return sliced.join(layer_keys(paths), LAYER_KEYS, "inner").select("path", *LAYER_ROW_COLUMNS, *carry)


def assigned_features(assigned: DataFrame, digits: int = 9) -> DataFrame:
    """Assigned rows with their Feature text, problem flag and null-geometry flag."""
    feats = _features(assigned, digits)
    return feats.select("path", *LAYER_KEYS, "region_id", "feature",
                        F.col("geometry").isNull().alias("null_item"),
                        F.col("geometry_problem").isNotNull().alias("bad_item"))


# Tasks that build collections, at most, unless the session has more shuffle partitions.
MAX_COLLECTION_TASKS = 10_000
COLLECTION_SCHEMA = "path string, features long, collection string"


def _collections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One collection per ``path`` of rows sorted by it, holding a single collection at a time."""
    current, text, count, asked = None, None, 0, False

    def closed() -> pa.RecordBatch:
        text.write(COLLECTION_FOOTER.encode())
        ends = pa.array([0, text.tell()], pa.int32()).buffers()[1]
        value = pa.StringArray.from_buffers(1, ends, pa.py_buffer(text.getbuffer()))
        return pa.record_batch([pa.array([current], pa.string()), pa.array([count], pa.int64()), value], ["path", "features", "collection"])

    for batch in batches:
        for path, rows in runs(batch, "path"):
            if text is None or path != current:
                if asked:
                    yield closed()
                current, text, count, asked = path, io.BytesIO(), 0, False
                text.write(COLLECTION_HEADER.encode())
            asked = asked or pc.any(rows.column("asked")).as_py()
            features = rows.column("feature").drop_null()
            if len(features):
                text.write(b"," if count else b"")
                text.write(joined(features, ","))
                count += len(features)
    if asked:
        yield closed()


def feature_collections(features: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """One FeatureCollection text per path, features ordered by id (binary), then by text.

    ``paths`` lists requested paths; one with no features gets ``"features": []``.
    Features arrive sorted and are appended one after the other, so a task holds one collection and no list of its
    features.  The collection is one value, which can't exceed 2 GB; the file sink has no such bound.
    """
    rows = features.select("path", "region_id", "feature", F.lit(paths is None).alias("asked"))
    tasks = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if paths is not None:
        asked = paths.select("path", F.lit(True).alias("asked")).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        rows = rows.unionByName(asked, allowMissingColumns=True)
        # Whoever stores the collections may buffer all those of a task, so a task gets few.
        tasks = max(tasks, min(2 * asked.count(), MAX_COLLECTION_TASKS))
    ordered = rows.repartition(tasks, "path").sortWithinPartitions("path", "region_id", "feature")
    return ordered.select("path", "feature", "asked").mapInArrow(_collections, COLLECTION_SCHEMA)


GEOMETRY_TYPE = ("geometry_problem", "geometry_type")
GEOMETRY_COUNTS = (*GEOMETRY_TYPE, "positions")


def with_geometry_type(rows: DataFrame, count: bool = False) -> DataFrame:
    """Add ``GEOMETRY_TYPE``: why each geometry is invalid, else its type; with ``count`` also its number of ``positions``.

    Run on the source rows, it spares their copies the work.  The text in ``geometry`` is then done with:
    only whether it is missing stays, as an empty text or null, so copies are short.
    """
    checked = with_geometry_check(rows)
    ok = F.col("geometry").isNotNull() & F.col("geometry_problem").isNull()
    if count:
        checked = with_value(checked, "positions", F.when(ok, G.position_count(G.geometry_members(F.col("_g")))))
    return with_value(checked, "geometry_type", F.when(ok, G.geometry_type(F.col("_g")))).drop("_g") \
        .withColumn("geometry", F.when(F.col("geometry").isNotNull(), ""))


def with_geometry_counts(rows: DataFrame) -> DataFrame:
    """Add ``GEOMETRY_COUNTS``: see ``with_geometry_type``."""
    return with_geometry_type(rows, count=True)


def layer_geometry_types(assigned: DataFrame) -> DataFrame:
    """Per path: features by geometry type, plus null and malformed geometry.

    Rows that carry ``GEOMETRY_TYPE`` aren't parsed again.
    """
    typed = assigned if set(GEOMETRY_TYPE) <= set(assigned.columns) else with_geometry_type(assigned)
    gtype = F.col("geometry_type")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))
    return typed.groupBy("path").agg(
        F.count(F.lit(1)).alias("features"),
        n(gtype.isin("Point", "MultiPoint")).alias("points"),
        n(gtype.isin("LineString", "MultiLineString")).alias("lines"),
        n(gtype == "Polygon").alias("polygons"),
        n(gtype == "MultiPolygon").alias("multipolygons"),
        n(gtype == "GeometryCollection").alias("collections"),
        n(F.col("geometry").isNull()).alias("nulls"),
        n(F.col("geometry_problem").isNotNull()).alias("malformed"))


def layer_vertex_counts(assigned: DataFrame) -> DataFrame:
    """Per path: features with valid geometry, their positions in total and the largest feature.

    Rows that carry ``GEOMETRY_COUNTS`` aren't parsed again.
    """
    counted = assigned if set(GEOMETRY_COUNTS) <= set(assigned.columns) else with_geometry_counts(assigned)
    return (counted.groupBy("path")
            .agg(F.count("geometry_type").alias("features_with_geometry"),
                 F.coalesce(F.sum("positions"), F.lit(0)).cast("long").alias("positions"),
                 F.coalesce(F.max("positions"), F.lit(0)).cast("long").alias("max_positions")))


def layer_sizes(features: DataFrame, max_bytes: int) -> DataFrame:
    """Predicted byte size of each layer file, before anything is written.

    Size = framing + UTF-8 bytes of every feature + one comma between features,
    exactly what the file sink writes.  ``oversized`` marks files at or above
    ``max_bytes`` (the files the simplification job must treat).
    """
    framing = len(COLLECTION_HEADER.encode()) + len(COLLECTION_FOOTER.encode())
    sized = (features.groupBy("path")
             .agg(F.count(F.lit(1)).alias("features"),
                  F.sum(F.octet_length("feature")).cast("long").alias("_b"),
                  F.max(F.col("bad_item").cast("int")).alias("_bad"))
             .withColumn("bytes", F.lit(framing) + F.col("_b") + F.col("features") - 1))
    return sized.select("path", "features", "bytes", (F.col("bytes") >= max_bytes).alias("oversized"),
                        (F.col("_bad") > 0).alias("has_malformed"))
