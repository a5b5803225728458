"""placecast: GPS-visit place recommendation on Apache Spark.

The library turns an OpenStreetMap extract and a store of phone GPS fixes into
visits (a fix whose nearest named place lies inside the fix's accuracy radius),
counts visits per place name, trains an ALS model on those counts and answers
whole tables of recommendation requests with the nearest branch of each
recommended place.  Every step is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, joins, aggregations and windows; no session is
created on import.

Packages:

* ``sources``   - declared-schema readers, stage tables, write guards
* ``functions`` - Column-level rules (number, tag, POI, WKT, time, distance)
* ``operators`` - table-level operators (fixes, OSM, spatial join, visits,
                  ratings, recommendation, ingest, approximate reports)
* ``plans``     - the end-to-end jobs and one entry point per report
* ``streaming`` - Structured Streaming ingest and visit detection
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
