"""strewn: Spark jobs over dated, classified, geolocated landing records.

The library imports delimited landing lines into a typed record store, searches
it by year range, bounding box and great-circle distance, counts it by year,
class, point, grid cell and world region, clusters landing points with k-means,
and trains and scores Naive Bayes classifiers.  Every function takes and
returns Spark DataFrames or Columns; the work runs as Spark SQL plans.

Subpackages:

* ``functions`` - column expressions (point parsing, distances, hashing, text).
* ``sources``   - reading tables and raw lines, writing and conforming the store.
* ``operators`` - counts, geo filters and joins, record upserts, clustering,
  classification and approximate summaries.
* ``plans``     - whole jobs with the signature ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the import, counts and upserts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
