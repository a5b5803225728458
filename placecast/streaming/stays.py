"""Visit sessions that are kept up to date while visits stream in.

The stays found so far are the state of the stream.  Each epoch joins the stays of
its own visits with them, so a late fix can lengthen a stay or join two, and no fix
is ever too late.  Stays are stored in buckets by device and name; an epoch reads and
writes only the buckets that its visits touch, as a new version beside the old one.
An epoch that is run again after a stop starts from the same earlier versions and
replaces its own, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import stays
from ..operators.visits import timed_visits
from ..sources.stages import is_complete, path_exists

BUCKETS = 64
_STAY = "device_id long, name string, start timestamp, end timestamp, n_fixes long"


def _stored(spark: SparkSession, out_dir: str, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
    """The newest version of every bucket, of epochs before ``before`` only."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], f"{_STAY}, bucket int")
    log = spark.read.schema(f"{_STAY}, epoch long, bucket int").parquet(out_dir)
    versions = log.where(F.lit(True) if before is None else F.col("epoch") < before).groupBy("bucket").agg(F.max("epoch"))
    newest = F.lit(False)
    # At most one pair of numbers per bucket; as a condition on folders it spares reading older versions.
    for bucket, epoch in versions.collect():
        if buckets is None or bucket in buckets:
            newest |= (F.col("bucket") == bucket) & (F.col("epoch") == epoch)
    return log.where(newest).drop("epoch")


def stay_writer(out_dir: str, gap_seconds: int = 300, buckets: int = BUCKETS) -> Callable[[DataFrame, int], None]:
    """What an epoch does with its visits (batch_id, position, name, device_id, timestamp): join them into the stored stays.

    ``buckets`` must stay the same as long as ``out_dir`` is used.
    """

    def write(visits: DataFrame, epoch: int) -> None:
        spark = visits.sparkSession
        points = timed_visits(visits, ["batch_id", "position"])
        new = stays.point_intervals(points, gap_seconds).withColumn("bucket", stays.key_bucket(buckets))
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        if not touched:
            return
        known = _stored(spark, out_dir, epoch, touched)
        joined = stays.join_intervals(new.unionByName(known).drop("bucket"), gap_seconds)
        joined = joined.withColumn("bucket", stays.key_bucket(buckets)).repartition("bucket")
        joined.write.mode("overwrite").partitionBy("bucket").parquet(f"{out_dir}/epoch={epoch}")

    return write


def current_stays(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per stay; an epoch that stopped while it was written does not count until it has run again."""
    if not path_exists(spark, out_dir):
        return _stored(spark, out_dir).drop("bucket")
    last = spark.read.schema("epoch long").parquet(out_dir).agg(F.max("epoch")).first()[0]
    finished = last is None or is_complete(spark, f"{out_dir}/epoch={last}")
    return _stored(spark, out_dir, None if finished else last).drop("bucket")
