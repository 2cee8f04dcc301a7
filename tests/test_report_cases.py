"""Every region report on one small table, with results worked out by hand.

Group (AAA, concession): AA-1 is valid 2000-2010 and again from 2005 on, AA-2
2000-2005 (delivered twice), BB-3 2005-2010 without geometry.  An inverted row
and one without id only add boundaries.  AA-2 also exists in BBB.
"""

import pytest

from geoslice.operators import catalog as cat
from geoslice.operators import reports as rep
from geoslice.operators import temporal as tmp
from tests.builders import regions

A, B = ("AAA", "concession"), ("BBB", "concession")
ROWS = [("AA-1", 2000, 2010), ("AA-1", 2005, None), ("AA-2", 2000, 2005), ("AA-2", 2000, 2005),
        {"region_id": "BB-3", "year_start": 2005, "year_end": 2010, "geometry": None}, {"region_id": None, "year_start": 2012, "year_end": 2013},
        ("AA-4", 2011, 2001), {"region_id": "AA-2", "country": "BBB"}, {"region_id": "AA-9", "country": None}]

EXPECTED = {
    # Only ids valid in all of 2001-2004 count; two versions of AA-2 give two times two rows.
    "as_of_2003": (lambda df: tmp.layer_as_of_year(tmp.sliced_regions(df), 2003).select("country", "region_id", "year_start", "year_end"),
                   [("AAA", "AA-1", 2001, 2004)] + [("AAA", "AA-2", 2001, 2004)] * 4 + [("BBB", "AA-2", 1, 9999)]),
    "history": (rep.region_slice_history, [(*A, "AA-1", 7, 2000, 9999, True), (*A, "AA-2", 2, 2000, 2004, True),
                                           (*A, "BB-3", 2, 2005, 2010, True), (*B, "AA-2", 1, 1, 9999, True)]),
    "several_versions": (rep.duplicate_version_report, [(*A, 2000, 2000, "AA-2", 2, 4), (*A, 2001, 2004, "AA-2", 2, 4),
                                                        (*A, 2005, 2009, "AA-1", 2, 4), (*A, 2010, 2010, "AA-1", 2, 4)]),
    "boundary_only": (rep.boundary_only_rows, [("AA-4", *A, 2011, 2001, "inverted"), ("AA-9", None, "concession", None, None, "null_key"),
                                               (None, *A, 2012, 2013, "null_id")]),
    "repeated": (lambda df: rep.repeated_versions(df).drop("geometry_length"), [("AA-2", *A, 2000, 2005, 2)]),
    "id_conflicts": (rep.region_id_conflicts, [("AA-2", 3, 2, 2)]),
    # End years are exclusive here: AA-2 is gone in 2005, when BB-3 begins without a shape.
    "by_year": (lambda df: rep.regions_by_year(df, 2004, 2005), [(*A, 2004, 2, 2), (*A, 2005, 2, 1), (*B, 2004, 1, 1), (*B, 2005, 1, 1)]),
    "changes": (rep.slice_changes, [(*A, 2000, 2000, None, 2, 2, 0), (*A, 2001, 2004, 2000, 2, 0, 0), (*A, 2005, 2009, 2001, 2, 1, 1),
                                    (*A, 2010, 2010, 2005, 2, 0, 0), (*A, 2011, 2011, 2010, 1, 0, 1), (*A, 2012, 2012, 2011, 1, 0, 0),
                                    (*A, 2013, 9999, 2012, 1, 0, 0), (*B, 1, 9999, None, 1, 1, 0)]),
    "feature_counts": (lambda df: rep.layer_feature_counts(df).where("year_start in (1, 2000, 2010)"),
                       [(*A, 2000, 2000, 5, 5, True), (*A, 2010, 2010, 5, 4, True), (*B, 1, 9999, 1, 1, True)]),
    "countries": (lambda df: rep.country_layer_summary(_paths(df)), [("AAA", 7, 7, 7, 21), ("BBB", 1, 1, 1, 1)]),
}


def _paths(df):
    return cat.layer_paths(cat.region_catalog(df), "u/")


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(spark, name):
    report, expected = EXPECTED[name]
    assert sorted(map(tuple, report(regions(spark, ROWS)).collect()), key=repr) == sorted(expected, key=repr)


def test_ports_of_two_countries_share_a_path(spark):
    df = regions(spark, [{"region_id": "WPI-1", "country": c, "node_type_slug": "port"} for c in ("X", "Y")] + [("AA-1", None, None)])
    assert [tuple(r) for r in rep.catalog_path_collisions(_paths(df)).collect()] == [("wp/port-1-9999.geo.json", 2, 2, 2, 2)]


def test_layer_split_by_prefix_and_level(spark):
    df = regions(spark, [{"region_id": "AA-1", "level": 2.0}, {"region_id": "BB-1", "level": 3.0}, {"region_id": "CC-1", "country": "Z"}])
    assert [tuple(r) for r in rep.split_layers(_paths(df)).collect()] == [(*A, 1, 9999, 2, 2, 2, 1, 2)]
