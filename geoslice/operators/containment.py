"""Find the polygons that contain each point, without comparing every point with every polygon.

A polygon's bounding box is covered by up to four square cells just as large as the box,
so small polygons lie in small cells and large ones in large cells.  A point looks up its
own cell of every size in use, which leaves the few polygons whose boxes hold it.
Whether it is inside follows from the edges that a line from the point to
the right crosses: an odd number means inside, holes included.  An outline travels
once to the points near it, which are sorted by latitude, so an edge meets only
the points beside it, however long the outline is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoslice.functions import geojson as G
from geoslice.operators.common import cut_lineage
from geoslice.session import checkpoint_dir

POLYGON = ["shape", "member", "part"]
PORT_SLUGS = ("port", "port-terminal")
# Cells have sides of 2^n degrees; none is smaller than this power.
LEAST_LEVEL = -20
# Points that meet an outline in one go, and comparisons at once, which bound a task's memory.
POINTS_AT_ONCE = 100_000
CROSSINGS_AT_ONCE = 1_000_000


def _level(size: Column) -> Column:
    """The power of two that covers a size."""
    return F.greatest(F.when(size > 0, F.ceil(F.log2(size))), F.lit(LEAST_LEVEL)).cast("int")


def _cell(value: Column, level: Column) -> Column:
    return F.floor(value / F.pow(F.lit(2.0), level)).cast("long")


def _outlines(shapes: DataFrame) -> DataFrame:
    """One row per polygon of ``shapes`` (``shape, members``), its rings joined in ``xs`` and ``ys`` with NaN after each."""
    def values(rings: Column, i: int) -> Column:
        return F.flatten(F.transform(rings, lambda ring: F.concat(F.transform(ring, lambda p: F.get(p, i)), F.array(F.lit(float("nan"))))))
    polygons = F.filter("members", lambda m: m["type"].isin("Polygon", "MultiPolygon"))
    parts = F.flatten(F.transform(polygons, lambda m: F.transform(m["coords"], lambda rings, k: F.struct(
        m["member"].alias("member"), k.alias("part"), values(rings, 0).alias("xs"), values(rings, 1).alias("ys")))))
    return shapes.select("shape", F.inline(parts)).select(*POLYGON, "xs", "ys")


def points_inside(xs: np.ndarray, ys: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which points (x, y) lie inside an outline, given as in ``_outlines``."""
    order = np.argsort(y)
    x, y = x[order], y[order]
    # No edge leads from one ring to the next.
    edge = np.flatnonzero(~np.isnan(ys[:-1]) & ~np.isnan(ys[1:]))
    first = np.searchsorted(y, np.minimum(ys[edge], ys[edge + 1]))
    beside = np.searchsorted(y, np.maximum(ys[edge], ys[edge + 1])) - first
    edge, first, beside = edge[beside > 0], first[beside > 0], beside[beside > 0]
    crossed = np.zeros(len(x), dtype=np.int64)
    group = np.cumsum(beside) // CROSSINGS_AT_ONCE
    for part in np.split(np.arange(len(edge)), np.flatnonzero(np.diff(group)) + 1):
        n = beside[part]
        e = np.repeat(edge[part], n)
        at = np.repeat(first[part] - np.cumsum(n) + n, n) + np.arange(len(e))
        right = x[at] < xs[e] + (y[at] - ys[e]) * (xs[e + 1] - xs[e]) / (ys[e + 1] - ys[e])
        crossed += np.bincount(at[right], minlength=len(x))
    inside = np.empty(len(x), dtype=bool)
    inside[order] = crossed % 2 == 1
    return inside


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        xs, ys, points = (batch.column(c) for c in ("xs", "ys", "points"))
        for k, shape in enumerate(batch.column("shape")):
            x, y = (v.to_numpy(zero_copy_only=False) for v in points[k].values.flatten())
            inside = points_inside(*(v[k].values.to_numpy(zero_copy_only=False) for v in (xs, ys)), x, y)
            if inside.any():
                yield pa.record_batch([pa.array(x[inside]), pa.array(y[inside]), pa.repeat(shape, int(inside.sum()))], ["x", "y", "shape"])


def polygons_around(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Every shape that has a polygon around each point: ``x, y, shape``, each pair once.

    ``points`` holds distinct ``x, y``; ``shapes`` holds ``shape`` (a unique key)
    and ``members`` (a member list, see ``functions.geojson``).  Coordinates
    are plane; a point on a border may count as inside or outside.
    """
    outlines = cut_lineage(_outlines(shapes))
    numbers = lambda c: F.filter(c, lambda v: ~F.isnan(v))
    boxes = outlines.select(*POLYGON, F.array_min("xs").alias("left"), F.array_max(numbers("xs")).alias("right"),
                            F.array_min("ys").alias("low"), F.array_max(numbers("ys")).alias("high")).where("right is not null") \
        .withColumn("level", _level(F.greatest(F.col("right") - F.col("left"), F.col("high") - F.col("low"))))
    level = F.col("level")
    covered = cut_lineage(
        boxes.withColumn("cx", F.explode(F.sequence(_cell(F.col("left"), level), _cell(F.col("right"), level))))
        .withColumn("cy", F.explode(F.sequence(_cell(F.col("low"), level), _cell(F.col("high"), level)))))
    # One row with the few cell sizes in use.
    levels = covered.agg(F.collect_set("level").alias("levels"))
    probes = points.crossJoin(F.broadcast(levels)).select("x", "y", F.explode("levels").alias("level")) \
        .withColumn("cx", _cell(F.col("x"), level)).withColumn("cy", _cell(F.col("y"), level))
    near = probes.join(covered, ["level", "cx", "cy"]).where(F.col("x").between(F.col("left"), F.col("right")) & F.col("y").between(F.col("low"), F.col("high")))
    turn = F.floor((F.row_number().over(Window.partitionBy(*POLYGON).orderBy("y")) - 1) / POINTS_AT_ONCE)
    groups = near.select("x", "y", *POLYGON, turn.alias("turn")).groupBy(*POLYGON, "turn").agg(F.collect_list(F.struct("x", "y")).alias("points"))
    return groups.join(outlines, POLYGON).select("shape", "xs", "ys", "points") \
        .mapInArrow(_found, f"x double, y double, shape {shapes.schema['shape'].dataType.simpleString()}").distinct()


def locate_ports(layer_rows: DataFrame) -> DataFrame:
    """The regions around each port, in whatever country; a port in no region has one row with nulls.

    Ports are rows of type ``port`` or ``port-terminal`` with a Point or MultiPoint; regions are
    all rows with polygons.  Rows without valid geometry are ignored.  Versions and repeated rows of a
    port or region count as one, and any version's match suffices.

    Returns distinct ``port_country, port_slug, port_id, country, node_type_slug, region_id``.
    """
    checkpoint_dir(layer_rows.sparkSession)
    keys = ["country", "node_type_slug", "region_id"]
    valid = G.with_geometry_check(layer_rows.where("geometry is not null")).where("geometry_problem is null")
    shaped = cut_lineage(valid.select(*keys, G.geometry_type(F.col("_g")).alias("type"), G.geometry_members(F.col("_g")).alias("members")))
    points = F.flatten(F.flatten(F.flatten(F.transform("members", lambda m: m["coords"]))))
    port_keys = ["port_country", "port_slug", "port_id"]
    ports = shaped.where(F.col("node_type_slug").isin(*PORT_SLUGS) & F.col("type").isin("Point", "MultiPoint")) \
        .select(*[F.col(k).alias(p) for k, p in zip(keys, port_keys)], F.explode_outer(points).alias("p")) \
        .select(*port_keys, F.get("p", 0).alias("x"), F.get("p", 1).alias("y")).distinct()
    shapes = cut_lineage(shaped.where(F.exists("members", lambda m: m["type"].isin("Polygon", "MultiPolygon")))
                         .withColumn("shape", F.monotonically_increasing_id()))
    around = polygons_around(ports.select("x", "y").where("x is not null").distinct(), shapes.select("shape", "members"))
    found = around.join(shapes.select("shape", *keys), "shape").select("x", "y", *keys).distinct()
    located = ports.join(found, ["x", "y"]).select(*port_keys, *keys).distinct()
    return ports.select(*port_keys).distinct().join(located, port_keys, "left").select(*port_keys, *keys)
