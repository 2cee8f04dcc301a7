"""Small region and file tables built by the tests."""

from pyspark.sql import functions as F

from geoslice.schema import LAYER_FILE_SCHEMA, REGION_SCHEMA

POINT = '{"type":"Point","coordinates":[1.5,2.5]}'


def regions(spark, rows, country="AAA", slug="concession"):
    """Rows are (region_id, year_start, year_end) or dicts of any region columns."""
    out = []
    for r in rows:
        if isinstance(r, dict):
            base = {"country": country, "node_type_slug": slug, "node_type_name": "Concession",
                    "geometry": POINT, "name": None}
            base.update(r)
        else:
            rid, ys, ye = r
            base = {"region_id": rid, "name": f"n-{rid}", "country": country, "node_type_slug": slug,
                    "node_type_name": "Concession", "year_start": ys, "year_end": ye, "geometry": POINT}
        out.append(tuple(base.get(f.name) for f in REGION_SCHEMA.fields))
    return spark.createDataFrame(out, REGION_SCHEMA)


def slice_rows(df):
    """Sorted (year_start, year_end, region_id) of sliced rows."""
    return sorted((r.year_start, r.year_end, r.region_id) for r in df.collect())


def files(spark, rows):
    """Rows are (path, content); bytes is the UTF-8 length, modified a fixed time."""
    import datetime
    t = datetime.datetime(2024, 1, 1)
    data = [(p, len(c.encode("utf-8")), t, c) for p, c in rows]
    return spark.createDataFrame(data, LAYER_FILE_SCHEMA)


def col_values(df, name):
    return [r[name] for r in df.select(F.col(name)).collect()]


def moved_rows(df):
    """Rows that the joins and groupings of an executed plan moved between tasks."""
    def walk(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return walk(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        own = metric.get().value() if metric.isDefined() else 0
        children = node.children()
        return own + sum(walk(children.apply(k)) for k in range(children.size()))
    return walk(df._jdf.queryExecution().executedPlan())
