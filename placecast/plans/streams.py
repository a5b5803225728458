"""Entry points that run the streaming jobs until the available input is drained.

Each entry point starts its streaming queries with an ``availableNow``
trigger over the upload batches in ``base_dir``, waits for them to finish and
returns the sink contents as a batch DataFrame.  The same functions in
``placecast.streaming`` run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import parse_fix_time
from ..operators.fixes import RAW_FIELDS
from ..sources.stages import new_run_dir
from ..sources.tables import table_path
from ..streaming import ingest as stream_ingest
from ..streaming import stays as stream_stays
from ..streaming import visits as stream_visits
from .inputs import Inputs

STREAM_FIX_COLUMNS = ["batch_id", "position", *RAW_FIELDS, "device_id", "received_at"]


def _ingested(spark: SparkSession, base_dir: str, workdir: str) -> DataFrame:
    store_max = Inputs(spark, base_dir).raw_fixes.agg(F.max("id")).first()[0] or 0
    return stream_ingest.run_ingest(spark, table_path(base_dir, "upload_batches"), store_max, f"{workdir}/ingest")


def _drain(query) -> None:
    query.awaitTermination()


def stream_ingest_upload_batches(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Stream the upload batches into the fix sink (accepted) and the quarantine sink (rejected)."""
    workdir = workdir or new_run_dir(spark, "stream_ingest")
    return _ingested(spark, base_dir, workdir).select(*STREAM_FIX_COLUMNS)


def stream_dedupe_redelivery(spark: SparkSession, base_dir: str, window: str = "24 hours",
                             workdir: str | None = None) -> DataFrame:
    """The ingest stream with copies delivered again within ``window`` removed (first copy kept)."""
    workdir = workdir or new_run_dir(spark, "stream_dedupe")
    fixes = _ingested(spark, base_dir, workdir)
    stream = spark.readStream.schema(fixes.schema).parquet(f"{workdir}/ingest/fixes")
    deduped = stream_ingest.dedupe_redelivery(stream, window)
    _drain(
        deduped.writeStream.format("parquet")
        .option("checkpointLocation", f"{workdir}/_checkpoints/dedupe")
        .trigger(availableNow=True)
        .start(f"{workdir}/dedupe")
    )
    return spark.read.parquet(f"{workdir}/dedupe")


def stream_hourly_fix_counts(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Running fix counts per device and hour of fix time, late rows included."""
    workdir = workdir or new_run_dir(spark, "stream_hourly")
    fixes = _ingested(spark, base_dir, workdir)
    stream = spark.readStream.schema(fixes.schema).parquet(f"{workdir}/ingest/fixes")
    keys = ["device_id", "hour_start"]
    _drain(
        stream_ingest.hourly_counts(stream).writeStream.outputMode("update")
        .foreachBatch(stream_ingest.upsert_log_sink(f"{workdir}/hourly", keys))
        .option("checkpointLocation", f"{workdir}/_checkpoints/hourly")
        .trigger(availableNow=True)
        .start()
    )
    return stream_ingest.latest(spark, f"{workdir}/hourly", keys).select("device_id", "hour_start", "n_fixes")


def upload_delay_by_device(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Per device: fixes, largest upload delay in seconds and fixes more than an hour late."""
    workdir = workdir or new_run_dir(spark, "upload_delay")
    fixes = _ingested(spark, base_dir, workdir)
    timed = fixes.select("device_id", "received_at", parse_fix_time("timestamp").alias("fix_time")).where(
        F.col("device_id").isNotNull() & F.col("fix_time").isNotNull()
    )
    delay = F.unix_micros("received_at").cast("double") / 1e6 - F.unix_micros("fix_time").cast("double") / 1e6
    return timed.withColumn("delay", delay).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.max("delay").alias("max_delay_s"),
        F.sum(F.when(F.col("delay") > 3600, 1).otherwise(0)).cast("long").alias("late_fixes"),
    )


def _detected(spark: SparkSession, base_dir: str, workdir: str, also=None) -> DataFrame:
    fixes = _ingested(spark, base_dir, workdir)
    catalog = Inputs(spark, base_dir).catalog
    query = stream_visits.start_visit_detection(
        spark, f"{workdir}/ingest/fixes", fixes.schema, catalog, f"{workdir}/visits",
        f"{workdir}/_checkpoints/visits", also=also,
    )
    _drain(query)
    return spark.read.parquet(f"{workdir}/visits")


def stream_detect_visits(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Visits of every streamed fix against the fixed catalog, appended per micro-batch."""
    workdir = workdir or new_run_dir(spark, "stream_visits")
    return _detected(spark, base_dir, workdir).select(*stream_visits.VISIT_STREAM_COLUMNS)


def stream_visit_counts(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Running visit counts per place name over the streamed visits."""
    workdir = workdir or new_run_dir(spark, "stream_visit_counts")
    _detected(spark, base_dir, workdir)
    return stream_visits.current_counts(spark, f"{workdir}/visits")


def stream_place_stays(spark: SparkSession, base_dir: str, gap_seconds: int = 300, workdir: str | None = None) -> DataFrame:
    """Visit sessions per device and place name, kept up to date with every batch of uploads."""
    workdir = workdir or new_run_dir(spark, "stream_stays")
    _detected(spark, base_dir, workdir, stream_stays.stay_writer(f"{workdir}/stays", gap_seconds))
    return stream_stays.current_stays(spark, f"{workdir}/stays").select("device_id", "name", "start", "end", "n_fixes")
