"""Jobs and reports over the phone-fix store and incoming upload batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx, fixes, ingest, recovery
from ..sources.stages import cut_lineage, new_run_dir, path_exists, write_table
from .inputs import Inputs

# ----------------------------------------------------------------------------- SQL stating each report (DuckDB dialect, used by the tests)
# The number rule in SQL: trimmed text that is a plain decimal, else NULL.
_NUM_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number_sql(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({col}), '{_NUM_RE}') "
        f"AND abs(TRY_CAST(trim({col}) AS DOUBLE)) < 'inf'::DOUBLE THEN TRY_CAST(trim({col}) AS DOUBLE) END)"
    )


SNAPSHOT_SCANPOINTS_SQL = f"""
SELECT id, {number_sql('latitude')} AS latitude, {number_sql('longitude')} AS longitude, timestamp,
       {number_sql('accuracy')} AS accuracy, {number_sql('altitude')} AS altitude, device_id
FROM gps_scanpoints
"""

QUARANTINE_BAD_SCANPOINTS_SQL = f"""
SELECT id,
       CASE WHEN NOT lat_ok AND NOT lon_ok THEN 'both' WHEN NOT lat_ok THEN 'latitude' ELSE 'longitude' END AS reason,
       latitude, longitude
FROM (SELECT id, latitude, longitude,
             coalesce({number_sql('latitude')} BETWEEN -90 AND 90, false) AS lat_ok,
             coalesce({number_sql('longitude')} BETWEEN -180 AND 180, false) AS lon_ok
      FROM gps_scanpoints)
WHERE NOT (lat_ok AND lon_ok)
"""

DUPLICATE_SCANPOINTS_SQL = """
SELECT min(id) AS first_id, count(*) AS n_copies, latitude, longitude, timestamp, accuracy, altitude
FROM gps_scanpoints
GROUP BY latitude, longitude, timestamp, accuracy, altitude
HAVING count(*) >= 2
"""

FIX_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z$"


def fix_time_sql(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({col}), '{FIX_TIME_RE}') "
        f"THEN TRY_CAST(rtrim(trim({col}), 'Z') AS TIMESTAMP) END)"
    )


SCANPOINT_QUALITY_REPORT_SQL = f"""
WITH firsts AS (
  SELECT latitude, longitude, timestamp, accuracy, altitude, min(id) AS first_id
  FROM gps_scanpoints GROUP BY ALL
), rows AS (
  SELECT g.device_id,
         NOT (coalesce({number_sql('g.latitude')} BETWEEN -90 AND 90, false)
              AND coalesce({number_sql('g.longitude')} BETWEEN -180 AND 180, false)) AS bad_position,
         coalesce({number_sql('g.accuracy')} < 0, true) AS bad_accuracy,
         {fix_time_sql('g.timestamp')} IS NULL AS bad_timestamp,
         g.id > f.first_id AS repeated
  FROM gps_scanpoints g JOIN firsts f
    ON g.latitude IS NOT DISTINCT FROM f.latitude AND g.longitude IS NOT DISTINCT FROM f.longitude
   AND g.timestamp IS NOT DISTINCT FROM f.timestamp AND g.accuracy IS NOT DISTINCT FROM f.accuracy
   AND g.altitude IS NOT DISTINCT FROM f.altitude
)
SELECT device_id, count(*) AS n_fixes,
       sum(CASE WHEN bad_position THEN 1 ELSE 0 END) AS bad_position,
       sum(CASE WHEN bad_accuracy THEN 1 ELSE 0 END) AS bad_accuracy,
       sum(CASE WHEN bad_timestamp THEN 1 ELSE 0 END) AS bad_timestamp,
       sum(CASE WHEN repeated THEN 1 ELSE 0 END) AS repeated
FROM rows GROUP BY device_id
"""

LIST_SCANPOINTS_SQL = "SELECT * FROM gps_scanpoints ORDER BY id LIMIT 100"

FIX_DENSITY_GRID_SQL = f"""
SELECT CAST(floor(lat / 0.01) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.01) AS BIGINT) AS cell_lon,
       count(*) AS n_fixes, count(DISTINCT device_id) AS n_devices
FROM (SELECT {number_sql('latitude')} AS lat, {number_sql('longitude')} AS lon, device_id FROM gps_scanpoints)
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY 1, 2
"""

FIX_POINTS_SQL = f"""
SELECT id, {{'lat': lat, 'lon': lon}} AS point, timestamp, accuracy, altitude, device_id
FROM (SELECT id, {number_sql('latitude')} AS lat, {number_sql('longitude')} AS lon, timestamp,
             {number_sql('accuracy')} AS accuracy, {number_sql('altitude')} AS altitude, device_id
      FROM gps_scanpoints)
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
"""

VALIDATE_UPLOAD_BATCHES_SQL = """
WITH parsed AS (
  SELECT batch_id, CASE WHEN json_valid(payload) THEN payload END AS payload, json_valid(payload) AS valid
  FROM upload_batches
), typed AS (
  SELECT batch_id,
         CASE WHEN valid AND json_type(payload) = 'ARRAY' THEN
           coalesce(list_bool_and(list_transform(
             CAST(json_extract(payload, '$[*]') AS JSON[]),
             lambda e: json_type(e) = 'OBJECT'
               AND coalesce(json_type(e, '$.latitude') = 'VARCHAR', false)
               AND coalesce(json_type(e, '$.longitude') = 'VARCHAR', false)
               AND coalesce(json_type(e, '$.timestamp') = 'VARCHAR', false)
               AND coalesce(json_type(e, '$.accuracy') = 'VARCHAR', false)
               AND coalesce(json_type(e, '$.altitude') = 'VARCHAR', false))), true)
         ELSE false END AS accepted,
         CASE WHEN valid AND json_type(payload) = 'ARRAY' THEN CAST(json_array_length(payload) AS INTEGER) END AS n
  FROM parsed
)
SELECT batch_id, accepted, CASE WHEN accepted THEN n END AS n_fixes FROM typed
"""


# ----------------------------------------------------------------------------- jobs

def snapshot_job(spark: SparkSession, base_dir: str, out_path: str, overwrite: bool = False) -> DataFrame:
    """Copy the whole fix store into the analytics fix table (numbers as doubles) and return it."""
    table = fixes.snapshot(Inputs(spark, base_dir).raw_fixes)
    write_table(table, out_path, overwrite=overwrite)
    return spark.read.parquet(out_path)


def fix_points_job(spark: SparkSession, base_dir: str, out_path: str, overwrite: bool = False) -> DataFrame:
    """Write the located fix table (clean fixes only) and return it."""
    write_table(Inputs(spark, base_dir).points, out_path, overwrite=overwrite)
    return spark.read.parquet(out_path)


def ingest_job(spark: SparkSession, base_dir: str, store_path: str, quarantine_path: str) -> DataFrame:
    """Validate upload batches, quarantine rejected ones unchanged and append accepted fixes.

    Batches already present in the appended store or the quarantine are
    skipped, so a rerun over the same batches adds no second copy.  Returns
    the rows appended by all runs so far.
    """
    inp = Inputs(spark, base_dir)
    batches = ingest.with_acceptance(inp.batches)
    seen = None
    for p in (store_path, quarantine_path):
        if path_exists(spark, p):
            ids = spark.read.parquet(p).select("batch_id").distinct()
            seen = ids if seen is None else seen.unionByName(ids)
    if seen is not None:
        batches = batches.join(seen.distinct(), "batch_id", "left_anti")
    batches = cut_lineage(batches, "batches")
    rejected = batches.where(~F.col("accepted")).drop("accepted")
    rejected.write.mode("append").parquet(quarantine_path)
    store = inp.raw_fixes
    if path_exists(spark, store_path):
        store = store.select("id").unionByName(spark.read.parquet(store_path).select("id"))
    appended = ingest.ingest(batches.where(F.col("accepted")).drop("accepted"), store)
    appended.write.mode("append").parquet(store_path)
    return spark.read.parquet(store_path)


# ----------------------------------------------------------------------------- entry points

def snapshot_scanpoints(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The whole fix store with numeric fields as doubles, written as the analytics fix table."""
    return snapshot_job(spark, base_dir, out_path or f"{new_run_dir(spark, 'snapshot')}/fixes")


def quarantine_bad_scanpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored fixes that cannot be placed on the map, with the reason."""
    return fixes.quarantine(Inputs(spark, base_dir).raw_fixes)


def fix_points(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean located fixes, written as the located fix table."""
    return fix_points_job(spark, base_dir, out_path or f"{new_run_dir(spark, 'fix_points')}/located")


def scanpoint_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device: stored fixes and counts of unusable positions, accuracies, times and repeats."""
    return fixes.quality_report(Inputs(spark, base_dir).raw_fixes)


def duplicate_scanpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixes stored more than once (identical raw text in all five fields)."""
    return fixes.duplicates(Inputs(spark, base_dir).raw_fixes)


def list_scanpoints(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """The listing endpoint: at most min(limit, 100) stored rows, smallest ids first."""
    return fixes.list_first(Inputs(spark, base_dir).raw_fixes, limit)


def lookup_scanpoints(spark: SparkSession, base_dir: str, ids: DataFrame) -> DataFrame:
    """Stored rows for a table of requested ids (column ``id``)."""
    return fixes.lookup(Inputs(spark, base_dir).raw_fixes, ids)


def export_upload_batches(spark: SparkSession, base_dir: str, size: int = 50) -> DataFrame:
    """Stored fixes re-packed into per-device JSON upload batches of at most ``size`` fixes."""
    return ingest.export_batches(Inputs(spark, base_dir).raw_fixes, size)


def export_wkt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean fixes as point text, latitude first."""
    return fixes.export_wkt(Inputs(spark, base_dir).points)


def parse_fix_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTC fix times and per-device out-of-order flags."""
    return fixes.fix_times(Inputs(spark, base_dir).raw_fixes)


def fix_density_grid(spark: SparkSession, base_dir: str, cell: float = 0.01) -> DataFrame:
    """Clean fixes and distinct devices per grid cell."""
    return fixes.density_grid(Inputs(spark, base_dir).points, cell)


def approx_accuracy_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of accuracy per device."""
    return approx.accuracy_quantiles(Inputs(spark, base_dir).raw_fixes)


def validate_upload_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the ingest API accepts each upload batch, and its fix count."""
    return ingest.validate(Inputs(spark, base_dir).batches)


def ingest_upload_batches(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Accepted upload fixes appended to the store with new keys; rejected batches quarantined."""
    workdir = workdir or new_run_dir(spark, "ingest")
    return ingest_job(spark, base_dir, f"{workdir}/store_appends", f"{workdir}/quarantine")


def recover_rejected_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable fixes of rejected upload batches, so that one bad element or a cut-off upload does not lose the rest."""
    return recovery.recover_fixes(Inputs(spark, base_dir).batches)
