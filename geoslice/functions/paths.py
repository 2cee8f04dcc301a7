"""Column expressions for layer file names and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoslice.schema import GEOJSON_SUFFIX

# A layer file name: {slug}-{start}-{end}.geo.json, slug of lower-case ASCII
# letters and hyphens, years of ASCII digits.
LAYER_FILE_NAME_PATTERN = r"^([a-z-]+)-([0-9]+)-([0-9]+)\.geo\.json$"


def layer_endpoint(code: Column, slug: Column, year_start: Column, year_end: Column) -> Column:
    """``{lower(code)}/{slug}-{start}-{end}.geo.json``; years as plain decimal integers."""
    return F.concat(F.lower(code), F.lit("/"), slug, F.lit("-"), year_start.cast("long").cast("string"),
                    F.lit("-"), year_end.cast("long").cast("string"), F.lit(GEOJSON_SUFFIX))


def combined_path(slug: Column, run: Column | None = None) -> Column:
    """``[run/]all/{slug}.geo.json``, the file that combines one slug across countries."""
    tail = F.concat(F.lit("all/"), slug, F.lit(GEOJSON_SUFFIX))
    return tail if run is None else F.concat(run, F.lit("/"), tail)
