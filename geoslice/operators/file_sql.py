"""Plain-SQL statements of the file-side reports, over ``layer_files`` and ``published_objects``.

They run on DuckDB and state each result independently of the DataFrame code.
"""

GEO_FILES_SQL = "SELECT path, bytes, modified FROM layer_files WHERE suffix(path, '.geo.json')"

OVERSIZED_FILES_SQL = """
SELECT path, bytes, bytes / 1000000.0 AS megabytes FROM layer_files
WHERE suffix(path, '.geo.json') AND bytes >= 6500000
"""

LAYER_FILE_NAMES_SQL = """
WITH p AS (
    SELECT path, string_split(path, '/') AS parts FROM layer_files
), q AS (
    SELECT path, parts[1] AS run, CASE WHEN len(parts) = 3 THEN parts[2] END AS folder,
           parts[len(parts)] AS file FROM p
), r AS (
    SELECT *, folder IS NOT NULL AND regexp_full_match(file, '[a-z-]+-[0-9]+-[0-9]+\\.geo\\.json') AS is_layer
    FROM q
)
SELECT path, run, folder, file, is_layer,
       CASE WHEN is_layer THEN regexp_extract(file, '^([a-z-]+)-([0-9]+)-([0-9]+)\\.geo\\.json$', 1) END AS slug,
       CASE WHEN is_layer THEN TRY_CAST(regexp_extract(file, '^([a-z-]+)-([0-9]+)-([0-9]+)\\.geo\\.json$', 2) AS INTEGER) END AS year_start,
       CASE WHEN is_layer THEN TRY_CAST(regexp_extract(file, '^([a-z-]+)-([0-9]+)-([0-9]+)\\.geo\\.json$', 3) AS INTEGER) END AS year_end,
       coalesce(folder = 'all', false) AS combined
FROM r
"""

FOLDER_SUMMARY_SQL = """
WITH f AS (
    SELECT string_split(path, '/') AS parts, bytes, suffix(path, '.geo.json') AS geo FROM layer_files
)
SELECT parts[1] AS run, count(*) AS files, count(*) FILTER (WHERE geo) AS geo_files,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       CAST(coalesce(sum(bytes) FILTER (WHERE geo), 0) AS BIGINT) AS geo_bytes,
       count(*) FILTER (WHERE geo AND bytes >= 6500000) AS oversized,
       count(*) FILTER (WHERE geo AND len(parts) = 3 AND parts[2] = 'all') AS combined
FROM f GROUP BY parts[1]
"""

CHANGED_FILES_SQL = """
SELECT l.path, l.bytes,
       CASE WHEN p.path IS NULL THEN 'new'
            WHEN l.bytes <> p.bytes THEN 'resized'
            ELSE 'newer' END AS reason
FROM layer_files l LEFT JOIN published_objects p ON l.path = p.path
WHERE string_split(l.path, '/')[-1] <> '.DS_Store'
  AND (p.path IS NULL OR l.bytes <> p.bytes OR l.modified > p.modified)
"""

RETIRED_OBJECTS_SQL = """
SELECT p.path, p.bytes, p.modified FROM published_objects p
WHERE NOT EXISTS (SELECT 1 FROM layer_files l WHERE l.path = p.path)
"""
