"""End-to-end jobs and one entry point per report.

Every entry point takes ``(spark, base_dir)`` where ``base_dir`` holds the raw
input tables (``osm_nodes``, ``osm_ways``, ``gps_scanpoints``,
``upload_batches``, ``place_requests`` as Parquet), plus optional parameters,
and returns a DataFrame.  Jobs that write tables write them under a run folder
in the cluster's shared folder (``spark.checkpoint.dir``) unless given one.
"""
