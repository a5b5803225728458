"""Streaming ingest equals batch ingest, survives restarts, and the redelivery dedupe keeps first copies."""

import datetime
import random

from pyspark.sql import functions as F

from placecast.operators import ingest
from placecast.sources import tables
from placecast.streaming import ingest as stream_ingest

# Made-up fixes for the tests.
A = '{"latitude":"1","longitude":"1","timestamp":"2026-01-01 00:00:00Z","accuracy":"1","altitude":"1"}'
B = '{"latitude":"2","longitude":"2","timestamp":"2026-01-01 00:00:10Z","accuracy":"1","altitude":"1"}'
C = '{"latitude":"3","longitude":"3","timestamp":"2026-01-01 00:00:20Z","accuracy":"1","altitude":"1"}'
T0 = datetime.datetime(2026, 1, 1, 1, 0, 0)


def _write_batch(spark, folder, rows, name):
    """Add one Parquet file of upload batches to the watched folder."""
    staged = f"{folder}_staging/{name}"
    spark.createDataFrame(rows, tables.UPLOAD_BATCHES).coalesce(1).write.parquet(staged)
    import glob
    import os
    import shutil

    os.makedirs(folder, exist_ok=True)
    for f in glob.glob(f"{staged}/*.parquet"):
        shutil.copy(f, f"{folder}/{name}-{os.path.basename(f)}")


def test_stream_equals_batch_and_restarts_cleanly(spark, scratch):
    src = f"{scratch}/in"
    _write_batch(spark, src, [(1, 5, T0, f"[{A}, {B}]"), (2, 5, T0, "broken")], "part1")
    out = f"{scratch}/out"
    first = stream_ingest.run_ingest(spark, src, 100, out)
    assert first.count() == 2
    _write_batch(spark, src, [(3, 6, T0 + datetime.timedelta(hours=1), f"[{B}, {A}, {C}]")], "part2")
    again = stream_ingest.run_ingest(spark, src, 100, out)  # restart from the checkpoint
    assert again.count() == 5
    batch = ingest.explode_fixes(ingest.with_acceptance(spark.read.parquet(src)).where("accepted"))
    key = ["batch_id", "position", "latitude", "longitude", "timestamp", "accuracy", "altitude"]
    assert sorted(map(tuple, again.select(*key).collect())) == sorted(map(tuple, batch.select(*key).collect()))
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    assert again.agg(F.min("id")).first()[0] > 100


def test_dedupe_within_window(spark, scratch):
    src = f"{scratch}/in"
    _write_batch(spark, src, [(1, 5, T0, f"[{A}, {B}]"), (2, 5, T0 + datetime.timedelta(hours=2), f"[{B}, {A}, {C}]")], "p")
    fixes = stream_ingest.run_ingest(spark, src, 0, f"{scratch}/out")
    assert fixes.count() == 5
    stream = spark.readStream.schema(fixes.schema).parquet(f"{scratch}/out/fixes")
    q = (stream_ingest.dedupe_redelivery(stream).writeStream.format("parquet")
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start(f"{scratch}/dd"))
    q.awaitTermination()
    kept = sorted((r.batch_id, r.position) for r in spark.read.parquet(f"{scratch}/dd").collect())
    assert kept == [(1, 0), (1, 1), (2, 2)]


def test_dedupe_state_has_few_groups_however_many_fixes(spark, scratch):
    n = 3000
    fixes = spark.range(2 * n).selectExpr(
        "id AS batch_id", "0 AS position", f"string(id % {n}) AS latitude", "'1' AS longitude", "'2026-01-01 00:00:00Z' AS timestamp",
        "'1' AS accuracy", "string(null) AS altitude", f"timestamp_seconds(id div {n} * 3600) AS received_at",
    )
    fixes.write.parquet(f"{scratch}/fixes")
    stream = spark.readStream.schema(fixes.schema).parquet(f"{scratch}/fixes")
    q = (stream_ingest.dedupe_redelivery(stream).writeStream.format("parquet")
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start(f"{scratch}/dd"))
    q.awaitTermination()
    assert sorted(r.batch_id for r in spark.read.parquet(f"{scratch}/dd").collect()) == list(range(n))
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress) <= stream_ingest.HOUR_PARTS


def test_one_file_and_a_folder_stream_alike_and_large_batches_have_distinct_keys(spark, scratch):
    many = "[" + ",".join([A] * 70_000) + "]"
    rows = [(1, 5, T0, many), (2, 5, T0, f"[{A}, {B}]")]
    df = spark.createDataFrame(rows, tables.UPLOAD_BATCHES)
    df.repartition(2).write.parquet(f"{scratch}/folder")
    df.coalesce(1).write.parquet(f"{scratch}/single")
    file = [f for f in spark.read.parquet(f"{scratch}/single").inputFiles()][0]
    for name, source in (("a", f"{scratch}/folder"), ("b", file)):
        fixes = stream_ingest.run_ingest(spark, source, 7, f"{scratch}/out-{name}")
        assert fixes.count() == 70_002 == fixes.select("id").distinct().count()


def test_a_first_copy_that_is_read_late_stays(spark, scratch):
    src = f"{scratch}/fixes"
    columns = "batch_id long, position int, latitude string, longitude string, timestamp string, accuracy string, altitude string, received_at timestamp"
    for batch, (days, lat) in enumerate([(1, "1"), (1, "1"), (11, "1"), (6, "1"), (6.5, "1"), (2, "2"), (400, "1"), (5, "2")]):
        row = (batch, 0, lat, "1", "t", "1", "1", T0 + datetime.timedelta(days=days))
        spark.createDataFrame([row], columns).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(columns).parquet(src)
        (stream_ingest.dedupe_redelivery(stream).writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck")
         .trigger(availableNow=True).start(f"{scratch}/dd").awaitTermination())
    assert sorted(r.batch_id for r in spark.read.parquet(f"{scratch}/dd").collect()) == [0, 2, 3, 5, 6, 7]


def test_copies_are_judged_by_their_neighbours_in_time():
    rng = random.Random(4)
    for _ in range(200):
        times, starts, ends, seen = [rng.randint(0, 60) for _ in range(rng.randint(1, 15))], [], [], []
        for t in times:
            near = any(0 <= t - s <= 5 for s in seen)
            assert stream_ingest.first_of_runs([t], starts, ends, 5) == [not near]
            seen.append(t)
        assert all(b - a > 5 for a, b in zip(ends, starts[1:])) and sorted(starts) == starts
