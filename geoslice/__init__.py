"""geoslice: turn time-versioned region tables into map-ready GeoJSON layers on Spark.

The package is organised by role:

* ``sources``   – readers for the region view, layer-file listings and GeoJSON files.
* ``functions`` – column expressions (GeoJSON validation, normalisation, path building).
* ``operators`` – DataFrame-to-DataFrame steps: validity slicing, catalog, features,
                  file reports, vertex/arc tables and simplification.
* ``sinks``     – writers that put whole GeoJSON / JSON files on a shared file system.
* ``plans``     – end-to-end jobs (catalog file, layer export, combine, size fitting,
                  publish listing) and the ``(spark, data_dir)`` job entry points.
* ``streaming`` – incremental versions of the catalog, the export and the publish list.
"""

__version__ = "0.1.0"
