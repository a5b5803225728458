"""Continuous visit detection over streamed fixes against a fixed place catalog.

Each micro-batch is matched with the batch visit detector (nearest places by
planar distance over the whole catalog, then the accuracy gate) inside
``foreachBatch``.  Every epoch writes its own folder of the visit sink,
replacing it if the epoch is replayed, so a restart from the checkpoint gives
no loss and no second copy.  Running visit counts per name are kept by a
streaming aggregation over the visit sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_number, valid_latitude, valid_longitude
from ..operators import visits as visit_ops
from ..operators.spatial import PointIndex

VISIT_STREAM_COLUMNS = ["batch_id", "position", "poi_id", "name", "accuracy", "planar_dist", "metres"]


def clean_stream_fixes(fixes: DataFrame) -> DataFrame:
    """Streamed fix rows parsed like the fix store, keyed by (batch_id, position)."""
    lat, lon = parse_number("latitude"), parse_number("longitude")
    parsed = fixes.select(
        "batch_id", "position", lat.alias("fix_lat"), lon.alias("fix_lon"),
        parse_number("accuracy").alias("accuracy"), parse_number("altitude").alias("altitude"), *visit_ops.SOURCE_COLUMNS,
    )
    return parsed.where(valid_latitude("fix_lat") & valid_longitude("fix_lon"))


def visit_writer(catalog: DataFrame, index: PointIndex, out_dir: str, also: Callable[[DataFrame, int], None] | None = None):
    """foreachBatch body: detect this epoch's visits and update the running counts, idempotently per epoch.

    ``also`` is called with the written visits and the epoch, and must be idempotent as well.
    """
    def write(batch: DataFrame, epoch_id: int):
        fixes = clean_stream_fixes(batch)
        found = visit_ops.detect(fixes, catalog, index=index).select(*VISIT_STREAM_COLUMNS, *visit_ops.SOURCE_COLUMNS)
        target = f"{out_dir}/epoch={epoch_id}"
        found.write.mode("overwrite").parquet(target)
        written = batch.sparkSession.read.parquet(target)
        counts = written.groupBy("name").agg(F.count(F.lit(1)).alias("visits"))
        counts.write.mode("overwrite").parquet(f"{out_dir}_counts/epoch={epoch_id}")
        if also:
            also(written, epoch_id)
    return write


def start_visit_detection(spark: SparkSession, fixes_folder: str, fixes_schema, catalog: DataFrame,
                          out_dir: str, checkpoint: str, available_now: bool = True,
                          also: Callable[[DataFrame, int], None] | None = None):
    """Detect visits for every fix appended to ``fixes_folder`` (the ingest sink)."""
    index = visit_ops.place_index(catalog)
    stream = spark.readStream.schema(fixes_schema).parquet(fixes_folder)
    w = stream.writeStream.foreachBatch(visit_writer(catalog, index, out_dir, also)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def current_counts(spark: SparkSession, visits_dir: str) -> DataFrame:
    """Running visit counts per name: the sum of every committed epoch's counts."""
    per_epoch = spark.read.parquet(f"{visits_dir}_counts")
    return per_epoch.groupBy("name").agg(F.sum("visits").cast("long").alias("visits"))
