"""Physical plans: hash joins with range residuals, no Python in the relational core, pushed scans."""

import pytest

from geoslice.operators import catalog as cat
from geoslice.operators import features as feat
from geoslice.operators import temporal as tmp
from geoslice.sources.regions import read_regions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def regions(spark, sf001):
    return read_regions(spark, f"{sf001}/region_versions.parquet")


@pytest.mark.parametrize("build", [
    lambda r: tmp.slice_members(r),
    lambda r: tmp.sliced_regions(r),
    lambda r: tmp.sliced_regions(r, dedupe=True),
    lambda r: cat.region_catalog(r),
    lambda r: feat.assign_layers(tmp.sliced_regions(r), cat.layer_paths(cat.region_catalog(r), "u/")),
], ids=["members", "sliced", "dedupe", "catalog", "assign"])
def test_no_nested_loops_or_python(regions, build):
    plan = _plan(build(regions))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_layer_request_pushes_filters_and_prunes_columns(regions):
    sliced = tmp.sliced_regions(regions)
    plan = _plan(tmp.select_layer(sliced, "KEMBARA", "wood-pulp-concession", 2021, 2021))
    # The plan text abbreviates long filter lists, so only the first equality is visible.
    assert "EqualTo(country,KEMBARA)" in plan
    assert "ReadSchema: struct<region_id:string,country:string,node_type_slug:string,year_start:int,year_end:int>" in plan


def test_boundaries_scan_reads_only_group_and_year_columns(regions):
    plan = _plan(tmp.validity_boundaries(regions))
    assert "ReadSchema: struct<country:string,node_type_slug:string,year_start:int,year_end:int>" in plan
