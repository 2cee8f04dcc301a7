"""Streams over tables in parts, stops between writes, output roots, and texts that are not quite JSON."""

import json
import os

import pytest

from geoslice.functions.geojson import with_geometry_check
from pyspark.sql import functions as F
from tests.builders import POINT, files

BASE = "u/"
ROWS = [("AA-1", 2000, 2010), ("AA-2", 2005, None), {"region_id": "WPI-3", "node_type_slug": "port"}]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _collection(*members):
    return '{"type":"GeometryCollection","geometries":[' + ",".join(members) + "]}"


OPEN_RING = '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,1]]]}'
FLAT_POINT = '{"type":"Point","coordinates":1}'

GEOMETRY_TEXTS = [
    (POINT, None), (f" {POINT}\n", None), (POINT + " xyz", "not_json"), (POINT + "," + POINT, "not_json"), ("", "not_json"),
    (POINT + "}", "not_json"), (POINT + "]", "not_json"), (POINT + ",0]", "not_json"), ("[1]", "not_object"), ("null", "not_object"),
    ('{"type":"Line","type":"Point","coordinates":[1,2]}', None),
    (_collection(OPEN_RING, FLAT_POINT), "bad_coordinates"), (_collection(OPEN_RING, POINT), "bad_ring"),
    (_collection(FLAT_POINT, '{"type":"point"}'), "bad_type"), (_collection(POINT, _collection(POINT)), "bad_coordinates"),
]


def test_reasons_of_bad_geometry(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(GEOMETRY_TEXTS)], "i int, geometry string")
    assert [r.geometry_problem for r in with_geometry_check(df).orderBy("i").collect()] == [p for _, p in GEOMETRY_TEXTS]
