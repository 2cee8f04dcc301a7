"""GeoJSON geometry as column expressions, evaluated inside the JVM.

Geometry travels between operators as GeoJSON text.  Inside an operator it is
parsed once into a variant and lifted to one uniform shape, the *member list*::

    array<struct<member int, type string, coords array<array<array<array<double>>>>>>

Every geometry type is raised to MultiPolygon depth (a Point ``p`` becomes
``[[[p]]]``, a LineString ``l`` becomes ``[[l]]``, a MultiLineString's lines
become parts with one ring each), and a GeometryCollection contributes one
member per child.  Validation, rounding, quantisation, position counting,
vertex explosion and JSON rebuilding are all higher-order functions over that
shape, so no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoslice.operators.common import with_value

# GeoJSON geometry types (RFC 7946), case-sensitive, and the array depth of
# their "coordinates" member.
COORDINATE_DEPTH = {
    "Point": 1,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 3,
    "Polygon": 3,
    "MultiPolygon": 4,
}
COLLECTION = "GeometryCollection"
GEOMETRY_TYPES = list(COORDINATE_DEPTH) + [COLLECTION]

# Reasons a geometry text is rejected, in the order they are checked.
PROBLEMS = ("not_json", "not_object", "bad_type", "bad_coordinates", "bad_ring")

_NUMBER = r"(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))"

COORDS4 = "array<array<array<array<double>>>>"


def _array_type(depth: int) -> str:
    t = "double"
    for _ in range(depth):
        t = f"array<{t}>"
    return t


def _schema_ok(schema: Column, depth: int) -> Column:
    """Coordinates nest exactly ``depth`` arrays of numbers; empty arrays allowed."""
    pattern = "^(" + "|".join(
        ["ARRAY<" * depth + _NUMBER + ">" * depth]
        + ["ARRAY<" * k + "VOID" + ">" * k for k in range(1, depth + 1)]) + ")$"
    return schema.rlike(pattern)


def _flatten_to(coords: Column, depth: int, target: int) -> Column:
    """Flatten nested arrays from ``depth`` down to ``target`` levels (NULL if any list is NULL)."""
    for _ in range(depth - target):
        coords = F.flatten(coords)
    return coords


def _position_ok(p: Column) -> Column:
    return F.size(p).isin(2, 3) & F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull() & ((F.size(p) == 2) | F.get(p, 2).isNotNull())


def _positions_ok(coords: Column, depth: int) -> Column:
    """Every position holds 2 or 3 non-null numbers and no list is null."""
    if depth == 1:
        cond = coords.isNotNull() & _position_ok(coords)
    else:
        cond = _once(_flatten_to(coords, depth, 2), lambda flat: flat.isNotNull() & F.forall(flat, _position_ok))
    return F.coalesce(cond, F.lit(False))


def _rings_ok(coords: Column, depth: int) -> Column:
    """Polygon rings have at least 4 positions and end where they start."""
    def ring(r: Column) -> Column:
        return (F.size(r) >= 4) & (F.try_element_at(r, F.lit(1)) == F.try_element_at(r, F.lit(-1)))
    cond = F.forall(_flatten_to(coords, depth, 3), ring)
    return F.coalesce(cond, F.lit(False))


def _coordinates_problem(coords: Column, name: str, depth: int) -> Column:
    problem = F.when(~_positions_ok(coords, depth), F.lit("bad_coordinates"))
    return problem.when(~_rings_ok(coords, depth), F.lit("bad_ring")) if name in ("Polygon", "MultiPolygon") else problem


def _simple_problem(v: Column) -> Column:
    """Problem of a non-collection geometry variant ``v`` known to be an object with a valid type."""
    gtype = F.try_variant_get(v, "$.type", "string")
    coords_v = F.try_variant_get(v, "$.coordinates", "variant")
    branches = None
    for name, depth in COORDINATE_DEPTH.items():
        typed = F.try_variant_get(v, "$.coordinates", _array_type(depth))
        schema_ok = _schema_ok(F.schema_of_variant(coords_v), depth)
        reason = F.when(~schema_ok, F.lit("bad_coordinates")).otherwise(_once(typed, lambda coords: _coordinates_problem(coords, name, depth)))
        branches = (F.when(gtype == name, reason) if branches is None
                    else branches.when(gtype == name, reason))
    return F.when(coords_v.isNull() | F.is_variant_null(coords_v) | (gtype == COLLECTION), F.lit("bad_coordinates")) \
        .otherwise(branches)


def _is_object(v: Column) -> Column:
    """True for a JSON object: only objects cast to a struct (here one with an unused field)."""
    return F.try_variant_get(v, "$", "struct<type: variant>").isNotNull()


def _member_problem(v: Column) -> Column:
    """Problem of one variant geometry object inside a collection or alone.

    A collection inside a collection has no coordinates of its own, which counts as missing ones.
    """
    gtype = F.try_variant_get(v, "$.type", "string")
    return (F.when(v.isNull() | F.is_variant_null(v) | ~_is_object(v), F.lit("bad_type"))
            .when(gtype.isNull() | ~gtype.isin(GEOMETRY_TYPES), F.lit("bad_type"))
            .otherwise(_simple_problem(v)))


def _once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """``fn(value)`` with ``value`` computed once, however often ``fn`` uses it."""
    return F.get(F.transform(F.array(value), fn), 0)


def one_json_value(text: Column) -> Column:
    """The variant of a text that is exactly one JSON value; NULL for anything else.

    The parser ignores what follows a value.  So the text is parsed as the first element of a list that
    ends with a hash of the text: whatever closes the list early loses the hash.
    """
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return _once(listed, lambda v: F.when(F.try_variant_get(v, "$[1]", "long") == mark, F.try_variant_get(v, "$[0]", "variant")))


def one_json_object(text: Column, schema: str) -> Column:
    """The fields in ``schema`` of a text that is exactly one JSON object; NULL for anything else."""
    mark = F.xxhash64(text)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_mark":'), mark.cast("string"), F.lit("}]")),
                         f"array<struct<{schema}, _mark: long>>")
    return _once(listed, lambda v: F.when((F.size(v) == 2) & (F.get(v, 1)["_mark"] == mark), F.get(v, 0)))


def _geometry_problem(v: Column) -> Column:
    gtype = F.try_variant_get(v, "$.type", "string")
    members = _as_members(v)
    names = F.array(*[F.lit(p) for p in PROBLEMS])
    # Of all members' problems, the one whose check comes first.
    first = F.array_min(F.transform(members, lambda m: F.array_position(names, _member_problem(m)))).cast("int")
    return (F.when(v.isNull(), F.lit("not_json"))
            .when(F.is_variant_null(v) | ~_is_object(v), F.lit("not_object"))
            .when(gtype.isNull() | ~gtype.isin(GEOMETRY_TYPES), F.lit("bad_type"))
            .when(members.isNull(), F.lit("bad_coordinates"))
            .otherwise(F.get(names, first - 1)))


def with_geometry_check(df: DataFrame) -> DataFrame:
    """Add ``_g``, the text in ``geometry`` parsed once, and ``geometry_problem``: why it is no valid geometry, or NULL.

    A missing geometry is valid.  Checks in order:
    ``not_json`` (not exactly one JSON value), ``not_object``, ``bad_type`` (missing
    or not one of the seven types, case-sensitive), ``bad_coordinates`` (not
    nested to the type's depth with positions of 2 or 3 numbers), ``bad_ring`` (a ring with fewer than 4 positions or not
    closed).  Collections check each member; the first check that any fails is the reason.  Of repeated keys the last one counts.
    """
    accept_repeated_keys(df.sparkSession)
    parsed = with_value(df, "_g", one_json_value(F.col("geometry")))
    return with_value(parsed, "geometry_problem", F.when(F.col("geometry").isNotNull(), _geometry_problem(F.col("_g"))))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session's variant parser take JSON objects with repeated keys, which are valid JSON."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _as_members(v: Column) -> Column:
    """A geometry as a list of simple geometries: a collection's members, else itself alone.

    Every later step handles one simple geometry inside a ``transform``, so
    its per-type logic appears once in the expression.
    """
    gtype = F.try_variant_get(v, "$.type", "string")
    return F.when(gtype == COLLECTION, F.try_variant_get(v, "$.geometries", "array<variant>")) \
        .otherwise(F.array(v))


def geometry_type(v: Column) -> Column:
    """The GeoJSON ``type`` member of a parsed geometry (no validation)."""
    return F.try_variant_get(v, "$.type", "string")


def _lift(v: Column, digits: int | None = None) -> Column:
    """Coordinates of a non-collection geometry variant at MultiPolygon depth.

    With ``digits``, numbers are read as ``decimal(38, digits)`` (rounded half
    away from zero on their exact decimal value) and then cast to double; both
    are native casts, with no per-number lambda.
    """
    gtype = F.try_variant_get(v, "$.type", "string")

    def get(depth):
        if digits is None:
            return F.try_variant_get(v, "$.coordinates", _array_type(depth))
        decimal = _array_type(depth).replace("double", f"decimal(38,{digits})")
        return F.try_variant_get(v, "$.coordinates", decimal).cast(_array_type(depth))
    return (F.when(gtype == "Point", F.array(F.array(F.array(get(1)))))
            .when(gtype.isin("MultiPoint", "LineString"), F.array(F.array(get(2))))
            .when(gtype == "MultiLineString", F.transform(get(3), lambda line: F.array(line)))
            .when(gtype == "Polygon", F.array(get(3)))
            .when(gtype == "MultiPolygon", get(4)))


def geometry_members(v: Column, digits: int | None = None) -> Column:
    """The member list of a parsed (valid) geometry; NULL for NULL or unparseable text.

    ``digits`` rounds every coordinate to that many decimals while reading.
    """
    def member(m: Column, i: Column) -> Column:
        return F.struct(i.alias("member"), F.try_variant_get(m, "$.type", "string").alias("type"),
                        _lift(m, digits).alias("coords"))
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None))
            .otherwise(F.transform(_as_members(v), member)))


def map_numbers(members: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply ``fn`` to every coordinate value of a member list, keeping its structure."""
    return F.transform(members, lambda m: F.struct(
        m["member"].alias("member"), m["type"].alias("type"),
        F.transform(m["coords"], lambda part: F.transform(part, lambda ring: F.transform(
            ring, lambda pos: F.transform(pos, fn)))).alias("coords")))


def quantize(value: Column, precision: float) -> Column:
    """``floor(v / precision + 0.5) * precision``: the output grid of simplified files.

    The grid index is divided by the integer scale ``1 / precision`` so the
    result is the double nearest the decimal (``12.34568``, not ``12.345680000000002``).
    """
    scale = float(round(1.0 / precision))
    return F.floor(value / F.lit(precision) + F.lit(0.5)).cast("double") / F.lit(scale)


def _at(arr: Column, i: int = 1) -> Column:
    """1-based element, NULL when out of range."""
    return F.try_element_at(arr, F.lit(i))


def _member_json(m: Column) -> Column:
    gtype = m["type"]
    c = m["coords"]

    def js(coords: Column) -> Column:
        return F.to_json(F.struct(gtype.alias("type"), coords.alias("coordinates")))
    return (F.when(gtype == "Point", js(_at(_at(_at(c)))))
            .when(gtype.isin("MultiPoint", "LineString"), js(_at(_at(c))))
            .when(gtype == "MultiLineString", js(F.transform(c, lambda part: _at(part))))
            .when(gtype == "Polygon", js(_at(c)))
            .when(gtype == "MultiPolygon", js(c)))


def members_to_json(members: Column, collection: Column) -> Column:
    """Rebuild GeoJSON text from a member list; ``collection`` says whether it was a collection."""
    joined = F.array_join(F.transform(members, _member_json), ",")
    return (F.when(members.isNull(), F.lit(None).cast("string"))
            .when(collection, F.concat(F.lit('{"type":"GeometryCollection","geometries":['), joined, F.lit("]}")))
            .otherwise(joined))


def with_rewritten_geometry(df, v: str, out: str, digits: int | None = None,
                            precision: float | None = None, when: Column | None = None):
    """Add column ``out``: the parsed geometry in column ``v`` re-emitted as GeoJSON text.

    Coordinates are rounded to ``digits`` decimals while reading, or snapped to
    multiples of ``precision``.  The member list is first kept as its own
    column so that building the text reads it instead of recomputing it in
    every branch.  ``when`` limits the work to rows where it holds.
    """
    members = geometry_members(F.col(v), digits)
    if precision is not None:
        members = map_numbers(members, lambda x: quantize(x, precision))
    if when is not None:
        members = F.when(when, members)
    staged = with_value(df, "_members", members).withColumn("_collection", geometry_type(F.col(v)) == COLLECTION)
    return staged.withColumn(out, members_to_json(F.col("_members"), F.col("_collection"))) \
        .drop("_members", "_collection")


def position_count(members: Column) -> Column:
    """Number of coordinate positions in a member list (closing positions included)."""
    per_member = F.transform(members, lambda m: F.aggregate(
        m["coords"], F.lit(0).cast("long"), lambda acc, part: acc + F.aggregate(
            part, F.lit(0).cast("long"), lambda a2, ring: a2 + F.size(ring).cast("long"))))
    return F.aggregate(per_member, F.lit(0).cast("long"), lambda acc, n: acc + n)


def vertex_structs(members: Column) -> Column:
    """One struct per position: member, part, ring, pos, x, y (a third value is dropped)."""
    return F.flatten(F.flatten(F.flatten(F.transform(members, lambda m: F.transform(
        m["coords"], lambda part, pi: F.transform(part, lambda ring, ri: F.transform(
            ring, lambda pos, k: F.struct(m["member"].alias("member"), pi.alias("part"),
                                          ri.alias("ring"), k.alias("pos"),
                                          _at(pos, 1).alias("x"), _at(pos, 2).alias("y")))))))))
