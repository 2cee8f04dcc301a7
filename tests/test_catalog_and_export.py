"""Hand-worked catalog, layer and file cases, plus sink round trips."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from geoslice.operators import catalog as cat
from geoslice.operators import features as feat
from geoslice.operators import temporal as tmp
from tests.builders import POINT, regions

BASE = "https://maps.example.org/data/"


def _catalog(df):
    return cat.layer_paths(cat.region_catalog(df), BASE)


def test_level_order_is_text_with_nulls_last(spark):
    df = regions(spark, [{"region_id": "AA-1", "level": 2.9}, {"region_id": "AA-2", "level": 10.0},
                         {"region_id": "AA-3", "level": None}])
    ordered = cat.order_catalog(_catalog(df)).orderBy("ordinal").collect()
    assert [r.level for r in ordered] == ["10", "2", None]
    assert [r.ordinal for r in ordered] == [1, 2, 3]


def test_range_request_and_empty_collection(spark):
    rows = [("a", None, 2020), ("b", 2020, 2023), ("c", 2023, None), ("d", None, None)]
    sliced = tmp.sliced_regions(regions(spark, rows))
    got = sorted(r.region_id for r in tmp.select_layer(sliced, "AAA", "concession", 2021, 2021).collect())
    assert got == ["b", "d"]
    assert tmp.select_layer(sliced, "AAA", "concession", 2019, 2020).count() == 0
    empty = spark.createDataFrame([], "path string, region_id string, feature string")
    wanted = spark.createDataFrame([("x/none.geo.json",)], "path string")
    row = feat.feature_collections(empty, wanted).collect()[0]
    assert row.features == 0 and json.loads(row.collection) == {"type": "FeatureCollection", "features": []}


def test_country_filter_is_case_sensitive(spark):
    df = regions(spark, [{"region_id": "AA-1"}, {"region_id": "BB-1", "country": "BEE"}])
    catalog = _catalog(df)
    assert [r.country_code for r in cat.filter_countries(catalog, ["AA"]).collect()] == ["AA"]
    assert cat.filter_countries(catalog, ["aa"]).count() == 0
    assert cat.filter_countries(catalog, []).count() == 2


def test_normalize_and_quarantine(spark):
    # Made-up geometry texts for the test, including deliberately broken ones.
    rows = [{"region_id": "p", "geometry": '{"type":"Point","coordinates":[12.3456789012,1,2]}'},
            {"region_id": "n", "geometry": None},
            {"region_id": "e", "geometry": ""},
            {"region_id": "w", "geometry": "POINT (1 2)"},
            {"region_id": "t", "geometry": '{"type":"Pointy","coordinates":[1,2]}'},
            {"region_id": "r", "geometry": '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,1]]]}'},
            {"region_id": "c", "geometry": '{"type":"LineString","coordinates":[[0,0],[1]]}'},
            {"region_id": "a", "geometry": '[1,2]'}]
    df = regions(spark, rows)
    reasons = {r.region_id: r.reason for r in feat.quarantine_bad_geometry(df).collect()}
    assert reasons == {"e": "not_json", "w": "not_json", "t": "bad_type", "r": "bad_ring",
                       "c": "bad_coordinates", "a": "not_object"}
    norm = {r.region_id: r for r in feat.normalize_geometry(df).collect()}
    assert norm["n"].valid and norm["n"].geometry is None
    assert json.loads(norm["p"].geometry)["coordinates"] == [12.345678901, 1.0, 2.0]
    assert norm["p"].geometry_type == "Point" and not norm["r"].valid


def test_every_geometry_type_round_trips(spark):
    geoms = {
        "Point": [1.5, 2.5], "MultiPoint": [[1, 2], [3, 4]], "LineString": [[0, 0], [1, 1]],
        "MultiLineString": [[[0, 0], [1, 1]], [[2, 2], [3, 3]]],
        "Polygon": [[[0, 0], [1, 0], [1, 1], [0, 0]]],
        "MultiPolygon": [[[[0, 0], [1, 0], [1, 1], [0, 0]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]],
    }
    rows = [{"region_id": t, "geometry": json.dumps({"type": t, "coordinates": c})} for t, c in geoms.items()]
    rows.append({"region_id": "GeometryCollection", "geometry": json.dumps(
        {"type": "GeometryCollection", "geometries": [{"type": "Point", "coordinates": [1, 2, 3]},
                                                      {"type": "LineString", "coordinates": [[0, 0], [1, 1]]}]})})
    out = {r.region_id: json.loads(r.geometry) for r in feat.normalize_geometry(regions(spark, rows)).collect()}
    for t, c in geoms.items():
        assert out[t] == {"type": t, "coordinates": c}
    assert out["GeometryCollection"]["geometries"][0]["coordinates"] == [1, 2, 3]


def test_features_keep_all_properties(spark):
    df = regions(spark, [{"region_id": "AA-1", "biome": None, "parent_name": None}])
    feature = json.loads(feat.to_features(tmp.sliced_regions(df)).collect()[0].feature)
    assert feature["id"] == "AA-1" and feature["type"] == "Feature"
    assert list(feature["properties"]) == ["name", "biome", "country", "region_id", "year_end", "year_start",
                                           "parent_name", "node_type_name", "node_type_slug",
                                           "parent_node_type_name"]
    assert feature["properties"]["year_end"] == 9999


def test_layer_counts(spark):
    rows = [{"region_id": "AA-1", "geometry": '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}'},
            {"region_id": "AA-2", "geometry": None}, {"region_id": "AA-3", "geometry": "oops"},
            {"region_id": "AA-4", "geometry": '{"type":"MultiPoint","coordinates":[[0,0],[1,1]]}'}]
    df = regions(spark, rows)
    assigned = feat.assign_layers(tmp.sliced_regions(df), _catalog(df))
    t = feat.layer_geometry_types(assigned).collect()[0]
    assert (t.features, t.polygons, t.points, t.nulls, t.malformed) == (4, 1, 1, 1, 1)
    v = feat.layer_vertex_counts(assigned).collect()[0]
    assert (v.features_with_geometry, v.positions, v.max_positions) == (2, 6, 4)


def test_catalog_counts_squared_repeats(spark):
    df = regions(spark, [("AA-1", 2000, 2010), ("AA-1", 2005, 2015)])
    counts = sorted((r.year_start, r.regions_count) for r in cat.region_catalog(df).collect())
    assert counts == [(2000, 1), (2005, 4), (2010, 1)]
    approx = sorted((r.year_start, r.approx_regions) for r in cat.approx_regions_per_layer(df).collect())
    assert approx == [(2000, 1), (2005, 1), (2010, 1)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    rows = [(f"AA-{i % 9}", 2000 + i % 5, 2003 + i % 7) for i in range(60)]
    df = regions(spark, rows).repartition(partitions)
    got = sorted(tuple(r) for r in cat.region_catalog(df).collect())
    base = sorted(tuple(r) for r in cat.region_catalog(regions(spark, rows)).collect())
    assert got == base
    assert F is not None


def test_geometry_is_checked_in_one_place_of_the_plan(spark):
    """Slices and repeats are counted without reading in geometry."""
    df = regions(spark, [{"region_id": "AA-1", "country": "AA", "node_type_slug": "farm", "year_start": 2000, "year_end": 2010, "geometry": POINT}])
    for prepare in (feat.with_checked_geometry, feat.with_geometry_counts):
        sliced = tmp.sliced_regions(df, prepare=prepare)
        plan = sliced._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall(r"\[_g#\d+\]", plan)) == 1
        assert sliced.count() == 1


def test_a_collection_is_built_without_a_list_of_its_features(spark):
    rows = spark.createDataFrame([("a", "2", "{}"), ("a", "1", "[]"), ("c", "1", "{}")], "path string, region_id string, feature string")
    got = feat.feature_collections(rows, spark.createDataFrame([("a",), ("b",), ("b",)], "path string"))
    assert "collect_list" not in got._jdf.queryExecution().optimizedPlan().toString()
    head = '{"type":"FeatureCollection","features":['
    assert sorted(got.collect()) == [("a", 2, head + "[],{}]}"), ("b", 0, head + "]}")]
    assert feat.feature_collections(rows).count() == 2


def test_counts_carried_from_source_rows_equal_those_of_copies(spark):
    shapes = [POINT, None, "{", '{"type":"LineString","coordinates":[[0,0],[1,1]]}']
    df = regions(spark, [{"region_id": f"AA-{i}", "country": "AA", "node_type_slug": "farm", "year_start": 2000, "year_end": 2010, "geometry": g}
                         for i, g in enumerate(shapes)])
    plain = feat.assign_layers(tmp.sliced_regions(df), _catalog(df))
    carried = feat.assign_layers(tmp.sliced_regions(df, carry=feat.GEOMETRY_COUNTS, prepare=feat.with_geometry_counts), _catalog(df), feat.GEOMETRY_COUNTS)
    for report, expected in ((feat.layer_geometry_types, (4, 1, 1, 0, 0, 0, 1, 1)), (feat.layer_vertex_counts, (2, 3, 2))):
        assert report(plain).collect() == report(carried).collect()
        assert report(carried).first()[1:] == expected
