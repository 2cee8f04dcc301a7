"""Ports inside regions against a test of every point with every polygon."""

import json
import math
import os
import random

from geoslice.operators import containment
from geoslice.operators.containment import locate_ports
from geoslice.plans import region_jobs
from tests.builders import moved_rows, regions


def _inside(x, y, polygon):
    crossed = 0
    for ring in polygon:
        for (x1, y1, *_), (x2, y2, *_) in zip(ring, ring[1:]):
            crossed += (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return crossed % 2 == 1


def _polygons(geometry):
    if geometry["type"] == "GeometryCollection":
        return [p for g in geometry["geometries"] for p in _polygons(g)]
    return {"Polygon": [geometry.get("coordinates")], "MultiPolygon": geometry.get("coordinates")}.get(geometry["type"], [])


def _expected(rows):
    ports, shapes = {}, []
    for r in rows:
        geometry = json.loads(r["geometry"])
        key = (r["country"], r["node_type_slug"], r["region_id"])
        if r["node_type_slug"] in ("port", "port-terminal") and geometry["type"] in ("Point", "MultiPoint"):
            ports.setdefault(key, set()).update(map(tuple, [geometry["coordinates"]] if geometry["type"] == "Point" else geometry["coordinates"]))
        shapes += [(key, p) for p in _polygons(geometry)]
    found = {(*port, *key) for port, points in ports.items() for key, polygon in shapes if any(_inside(p[0], p[1], polygon) for p in points)}
    return found | {(*port, None, None, None) for port in ports if not any(f[:3] == port for f in found)}


def _blob(draw, x, y, size):
    points = [[x + size * draw.uniform(0.4, 1) * math.cos(a / 9 * 2 * math.pi), y + size * draw.uniform(0.4, 1) * math.sin(a / 9 * 2 * math.pi)] for a in range(9)]
    return points + points[:1]


def test_holes_parts_collections_and_sizes(spark):
    draw, rows = random.Random(1), []
    for k in range(60):
        x, y, size = draw.uniform(-10, 10), draw.uniform(-10, 10), 10 ** draw.uniform(-3, 1)
        polygon = [_blob(draw, x, y, size), _blob(draw, x, y, size / 3)]
        geometry = [{"type": "Polygon", "coordinates": polygon}, {"type": "MultiPolygon", "coordinates": [polygon, [_blob(draw, x + 2, y, size)], []]},
                    {"type": "GeometryCollection", "geometries": [{"type": "Point", "coordinates": [x, y]}, {"type": "Polygon", "coordinates": polygon}]}][k % 3]
        rows.append({"region_id": f"R{k % 50}", "node_type_slug": "state", "geometry": json.dumps(geometry)})
        for j in range(4):
            near = [[x + draw.uniform(-1, 1) * size, y + draw.uniform(-1, 1) * size, 5.0][:draw.choice([2, 3])] for _ in range(3)]
            geometry = {"type": "MultiPoint", "coordinates": near} if j == 0 else {"type": "Point", "coordinates": near[0]}
            rows.append({"region_id": f"P{k}-{j % 3}", "node_type_slug": draw.choice(["port", "port-terminal"]), "geometry": json.dumps(geometry)})
    rows.append({"region_id": "P-far", "node_type_slug": "port", "geometry": '{"type":"Point","coordinates":[170,80]}'})
    rows = [{"country": "AAA", **r} for r in rows]
    bad = [{"region_id": "P-bad", "node_type_slug": "port", "geometry": "{"}, {"region_id": "P-none", "node_type_slug": "port", "geometry": None}]
    got = [tuple(r) for r in locate_ports(regions(spark, rows + rows[:20] + bad)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected(rows)


def test_a_long_outline_meets_its_points_once(spark, monkeypatch):
    monkeypatch.setattr(containment, "CROSSINGS_AT_ONCE", 50)
    draw, n = random.Random(2), 4000
    ring = [[(3 + math.sin(40 * a)) * math.cos(a), (3 + math.sin(40 * a)) * math.sin(a)] for a in (2 * math.pi * k / n for k in range(n))]
    ring.append(ring[0])
    points = [(draw.uniform(-4, 4), draw.uniform(-4, 4)) for _ in range(40)]
    shapes = spark.createDataFrame([(7, [(0, "Polygon", [[ring]])])], "shape long, members array<struct<member: int, type: string, coords: array<array<array<array<double>>>>>>")
    around = containment.polygons_around(spark.createDataFrame(points, "x double, y double"), shapes)
    assert {(r.x, r.y) for r in around.collect()} == {p for p in points if _inside(*p, [ring])}
    assert moved_rows(around) < n


def test_no_rows(spark):
    assert locate_ports(regions(spark, [])).count() == 0


def test_ports_of_a_year(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [r.asDict() for r in region_jobs.layer_as_of_year(spark, folder).distinct().collect()]
    valid = []
    for r in rows:
        try:
            g = json.loads(r["geometry"] or "")
            rings = [ring for p in _polygons(g) for ring in p]
            if g["type"] in ("Point", "MultiPoint", "Polygon", "MultiPolygon", "GeometryCollection") and all(len(x) > 3 and x[0] == x[-1] for x in rings):
                valid.append(r)
        except (ValueError, TypeError, KeyError):
            continue
    got = {tuple(r) for r in region_jobs.locate_ports(spark, folder).collect()}
    assert got == _expected(valid)
    assert any(r[3] for r in got)
