"""Continuous ingest of upload batches.

Upload batches arrive as Parquet files (one row per HTTP upload) in a folder.
The stream validates every batch as a whole, appends the fixes of accepted
batches to a Parquet sink and writes rejected batches unchanged to a
quarantine sink.  Both sinks are file sinks with their own checkpoints, so a
restart after a stop resumes from the checkpoint with no loss and no second
copy.  Late and redelivered batches are kept; nothing is deduplicated unless
``dedupe_redelivery`` is used.
"""

from __future__ import annotations

import bisect
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.geo import parse_fix_time
from ..operators import ingest as ingest_ops
from ..operators.fixes import RAW_FIELDS
from ..sources.tables import UPLOAD_BATCHES

# The pandas functions below run in Python workers; ship this module's code with them so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stream fixes are keyed by (batch_id, position); the store key packs both above the existing keys.
# A fix takes over 64 bytes of JSON and a text holds under 2**31 bytes, so every position fits.
POSITION_BITS = 25


def read_batches(spark: SparkSession, folder: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Upload batches arriving as Parquet files in ``folder``, which may also be a single file.

    The schema is declared and each micro-batch takes at most
    ``max_files_per_trigger`` new files.
    """
    reader = spark.readStream.schema(UPLOAD_BATCHES).option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark takes a plain path for a folder; a pattern that matches only this name also finds a file.
    parent, _, name = folder.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")


def accepted_fixes(batches: DataFrame, store_max_id: int) -> DataFrame:
    """Fix rows of accepted batches with a store key above ``store_max_id`` derived from (batch, position)."""
    rows = ingest_ops.explode_fixes(ingest_ops.with_acceptance(batches).where(F.col("accepted")))
    key = F.lit(int(store_max_id) + 1) + F.shiftleft(F.col("batch_id"), POSITION_BITS) + F.col("position")
    return rows.select(key.alias("id"), *rows.columns)


def rejected_batches(batches: DataFrame) -> DataFrame:
    return ingest_ops.with_acceptance(batches).where(~F.col("accepted")).drop("accepted")


def start_ingest(spark: SparkSession, batches_folder: str, store_max_id: int, out_dir: str,
                 available_now: bool = True, processing_time: str = "5 seconds"):
    """Start the two sink queries; returns (fixes_query, quarantine_query)."""
    batches = read_batches(spark, batches_folder)

    def sink(df: DataFrame, name: str):
        w = df.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
        return w.outputMode("append").start(f"{out_dir}/{name}")

    return sink(accepted_fixes(batches, store_max_id), "fixes"), sink(rejected_batches(batches), "quarantine")


def run_ingest(spark: SparkSession, batches_folder: str, store_max_id: int, out_dir: str) -> DataFrame:
    """Drain all available batches through the ingest stream and return the fix sink."""
    for q in start_ingest(spark, batches_folder, store_max_id, out_dir):
        q.awaitTermination()
    return spark.read.parquet(f"{out_dir}/fixes")


# ----------------------------------------------------------------------------- redelivery dedupe

DEDUPE_OUTPUT = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    *[T.StructField(f, T.StringType()) for f in RAW_FIELDS],
    T.StructField("received_at", T.TimestampType()),
])
# Runs of copies that follow each other within the window: the fix, its run's first and last times in microseconds and when it was last read.
DEDUPE_STATE = T.StructType([
    T.StructField("fixes", T.ArrayType(T.StringType())),
    *[T.StructField(f, T.ArrayType(T.LongType())) for f in ("starts", "ends", "read_at")],
])
# Copies have the same fix time, so a group holds an hour's fixes; its parts keep many fixes with the same odd time apart.
HOUR_TEXT, HOUR_PARTS = len("2026-01-01 00"), 4


def first_of_runs(times: list[int], starts: list[int], ends: list[int], window: int) -> list[bool]:
    """Which of the times, taken in order, have no earlier copy at most ``window`` before them; adds all to the runs.

    Runs are apart by more than the window, so an earlier copy is near exactly if
    the last run that starts before the time reaches to within the window.
    """
    keep = []
    for t in times:
        at = bisect.bisect_right(starts, t)
        near_before = at > 0 and t - ends[at - 1] <= window
        near_after = at < len(starts) and starts[at] - t <= window
        keep.append(not near_before)
        first = starts[at - 1] if near_before else t
        last = ends[at] if near_after else max(t, ends[at - 1]) if near_before else t
        begin, end = at - near_before, at + near_after
        starts[begin:end], ends[begin:end] = [first], [last]
    return keep


def _micros(times: pd.Series) -> list[int]:
    return times.astype("datetime64[us]").astype("int64").tolist()


def _dedupe_group(window: pd.Timedelta):
    micros = window // pd.Timedelta(microseconds=1)

    def fn(key, pdfs, state: GroupState):
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat([*pdfs]).sort_values(["received_at", "batch_id", "position"], kind="stable")
        now = max(_micros(rows["read_at"]))
        runs = {}
        for fix, start, end, read_at in zip(*state.get) if state.exists else ():
            # Copies received within the window of each other are read within about as long.
            if now - read_at <= 2 * micros:
                starts, ends, _ = runs.setdefault(fix, ([], [], read_at))
                starts.append(start)
                ends.append(end)
        keep = []
        for fix, time in zip(rows["fix"], _micros(rows["received_at"])):
            starts, ends, _ = runs.get(fix, ([], [], now))
            keep += first_of_runs([time], starts, ends, micros)
            runs[fix] = starts, ends, now
        kept = [(fix, *run, read_at) for fix, (starts, ends, read_at) in runs.items() for run in zip(starts, ends)]
        state.update(tuple(map(list, zip(*kept))))
        state.setTimeoutTimestamp((now + 2 * micros) // 1000 + 1)
        yield rows.loc[keep, [f.name for f in DEDUPE_OUTPUT.fields]]

    return fn


def dedupe_redelivery(fixes: DataFrame, window: str = "24 hours") -> DataFrame:
    """Drop a fix when an identical copy (same five raw fields) was received at most ``window`` before it.

    Batches may be read in any order and however late; each copy is judged by those
    received next to it among all read so far.  No fix is lost: a copy that was
    passed on stays, even if an earlier one within the window is read after it.
    The state of a fix is removed after twice the window without a further copy.
    """
    # The clock of the reading stream ages the state; by it no row is late.
    keyed = fixes.select("batch_id", "position", *RAW_FIELDS, "received_at", F.current_timestamp().alias("read_at"))
    keyed = keyed.withWatermark("read_at", "1 minute").withColumn("fix", F.md5(F.to_json(F.struct(*RAW_FIELDS))))
    hour, part = F.substring("timestamp", 1, HOUR_TEXT), F.pmod(F.xxhash64(*RAW_FIELDS), F.lit(HOUR_PARTS))
    return keyed.withColumn("hour", hour).withColumn("part", part).groupBy("hour", "part").applyInPandasWithState(
        _dedupe_group(pd.Timedelta(window)), DEDUPE_OUTPUT, DEDUPE_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


# ----------------------------------------------------------------------------- running counts

def hourly_counts(fixes: DataFrame) -> DataFrame:
    """Accepted fixes per device and hour of fix time; no watermark, so late rows still count."""
    timed = fixes.select("device_id", parse_fix_time("timestamp").alias("fix_time")).where(
        F.col("device_id").isNotNull() & F.col("fix_time").isNotNull()
    )
    # Hour starts are UTC hours whatever the session time zone is.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fix_time") / 3600) * 3600)
    return timed.groupBy("device_id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_fixes")
    )


def upsert_log_sink(out_dir: str, key_cols):
    """foreachBatch writer for update-mode aggregates: each epoch's changed rows go to their own folder.

    Rewriting an epoch folder is idempotent, so a replayed epoch after a restart
    leaves no second copy; the current value of a key is its row from the
    latest epoch (see ``latest``).
    """
    def write(df: DataFrame, epoch_id: int):
        df.withColumn("_epoch", F.lit(int(epoch_id))).write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch_id}")
    return write


def latest(spark: SparkSession, out_dir: str, key_cols) -> DataFrame:
    """Current value per key from an upsert log written by ``upsert_log_sink``."""
    log = spark.read.parquet(out_dir)
    best = log.groupBy(*key_cols).agg(F.max_by(F.struct(*[c for c in log.columns if c not in key_cols]), "_epoch").alias("_v"))
    return best.select(*key_cols, "_v.*").drop("_epoch", "epoch")
