"""Coordinate systems that GeoJSON files declare, so that combining layers never relabels one silently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoslice.functions.geojson import one_json_object
from geoslice.operators.common import with_value
from geoslice.schema import GEOJSON_SUFFIX

# Names of longitude and latitude on WGS84, in lower case.
WGS84_NAMES = ("epsg:4326", "urn:ogc:def:crs:epsg::4326", "urn:ogc:def:crs:ogc:1.3:crs84")


def crs_name(crs: Column) -> Column:
    """The text at ``properties.name`` of a ``crs`` member given as JSON text."""
    parsed = F.try_parse_json(crs)
    name = F.try_variant_get(parsed, "$.properties.name", "variant")
    return F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get(parsed, "$.properties.name", "string"))


def crs_status(crs: Column) -> Column:
    """``unlabelled``, ``same`` as EPSG:4326 or in ``conflict`` with it, for a ``crs`` member given as JSON text."""
    named = F.try_variant_get(F.try_parse_json(crs), "$.type", "string") == "name"
    same = named & F.lower(crs_name(crs)).isin(*WGS84_NAMES)
    return F.when(crs.isNull(), "unlabelled").when(F.coalesce(same, F.lit(False)), "same").otherwise("conflict")


def check_layer_crs(files: DataFrame) -> DataFrame:
    """``path, crs, status`` of every GeoJSON file in a listing with contents.

    ``crs`` is the name as declared.  A file whose text isn't exactly one JSON
    object is ``unreadable``; see ``crs_status`` for the others.  Labels inside
    features don't count, nor do the coordinates.
    """
    geo = files.where(F.col("path").endswith(GEOJSON_SUFFIX)).select("path", "content")
    parsed = with_value(geo, "parsed", one_json_object(F.col("content"), "crs: string"))
    readable, crs = F.col("parsed").isNotNull(), F.col("parsed.crs")
    return parsed.select("path", F.when(readable, crs_name(crs)).alias("crs"),
                         F.when(readable, crs_status(crs)).otherwise("unreadable").alias("status"))
