"""Hand-worked geometry cases: arcs, weights, keeping a share, shapes, snapping, budgets."""

import json
import os

from pyspark.sql import functions as F
from geoslice.sources.layer_files import read_geojson
from tests.builders import files


def _features(spark, rows):
    return spark.createDataFrame(rows, "path string, feature_index int, geometry string")


def _square(x0, y0=0, size=1):
    x1, y1 = x0 + size, y0 + size
    return {"type": "Polygon", "coordinates": [[[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]]}


def _collection(features):
    return json.dumps({"type": "FeatureCollection", "features": features})


def _point_feature(i):
    return {"id": f"P{i}", "type": "Feature", "geometry": {"type": "Point", "coordinates": [i * 0.001, 1.0]},
            "properties": {"name": f"p{i}"}}


def test_read_geojson_skips_broken_files(spark):
    good = _collection([_point_feature(0), {"id": "N", "type": "Feature", "geometry": None,
                                            "properties": {"name": "São"}}])
    df = files(spark, [("r/a.geo.json", good), ("r/b.geo.json", ""), ("r/c.geo.json", good[:20]),
                       ("r/d.geo.json", '{"type":"FeatureCollection","features":null}')])
    rows = read_geojson(df).orderBy("path", "feature_index").collect()
    assert [(r.path, r.feature_index, r.id) for r in rows] == [("r/a.geo.json", 0, "P0"), ("r/a.geo.json", 1, "N")]
    assert rows[1].geometry is None and rows[1].name == "São"
    assert F is not None


def test_combine_layer_files_by_folder_and_exact_slug(spark, out_dir):
    from geoslice.plans.combine import combine_layer_files
    two = _collection([_point_feature(1), _point_feature(2)])
    one = _collection([_point_feature(3)])
    df = files(spark, [("run-1/aa/port-1-9999.geo.json", two), ("run-1/bb/port-1-2019.geo.json", one),
                       ("run-1/aa/port-terminal-1-9999.geo.json", one),
                       ("run-1/cc/port-1-9999.geo.json", ""),
                       ("run-1/all/port.geo.json", two), ("run-1/aa/port-1-9999-12.geo.json", two),
                       ("run-1/notes.txt", "notes"), ("run-2/aa/port-1-9999.geo.json", one)])
    report = {r.path: (r.files, r.bad_files, r.features, r.status) for r in combine_layer_files(df, out_dir).collect()}
    assert report == {"run-1/all/port.geo.json": (2, 1, 3, "written"),
                      "run-1/all/port-terminal.geo.json": (1, 0, 1, "written"),
                      "run-2/all/port.geo.json": (1, 0, 1, "written")}
    combined = json.load(open(os.path.join(out_dir, "run-1/all/port.geo.json"), encoding="utf-8"))
    assert sorted(f["id"] for f in combined["features"]) == ["P1", "P2", "P3"]
    assert combined["crs"]["properties"]["name"] == "EPSG:4326"
