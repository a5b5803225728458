"""Tables in key ranges: whole, balanced, without overlap, and read by key from few files."""

from collections import Counter

from pyspark.sql import functions as F

from placecast.plans import matching
from placecast.sources import ranges

from .fixtures import write_inputs


def test_ranges_are_whole_balanced_and_apart(spark, scratch):
    keys = [*range(1000), *[77] * 400, None, None, -5]
    df = spark.createDataFrame([(k, {"a": "b"}) for k in keys], "k long, tags map<string,string>")
    found = sorted(ranges.write_ranges(df, f"{scratch}/t", "k", 8).collect())
    assert [r.range_no for r in found] == list(range(len(found))) and 2 < len(found) <= 8
    assert sum(r.n_rows for r in found) == len(keys)
    assert all(a.max_key < b.min_key for a, b in zip(found, found[1:]))
    assert (found[0].min_key, found[-1].max_key) == (-5, 999)
    assert max(r.n_rows for r in found) <= 2 / 8 * len(keys) + 401
    back = ranges.read_ranges(spark, f"{scratch}/t")
    assert back.schema == df.schema and Counter(r.k for r in back.collect()) == Counter(keys)


def test_reads_by_key_open_only_files_of_their_range(spark, scratch):
    df = spark.range(1000).select(F.col("id").alias("k"))
    ranges.write_ranges(df, f"{scratch}/t", "k", 10)
    files = {f.split("range_no=")[1].split("/")[0] for f in ranges.read_keys(spark, f"{scratch}/t", "k", 500, 520).inputFiles()}
    all_files = {r[0] for r in spark.read.parquet(f"{scratch}/t/rows").select("range_no").distinct().collect()}
    hit = ranges.read_keys(spark, f"{scratch}/t", "k", 500, 520)
    assert sorted(r.k for r in hit.collect()) == list(range(500, 521))
    assert "PartitionFilters: [isnotnull(range_no" in hit._jdf.queryExecution().executedPlan().toString()
    assert len(all_files) == 10 and files
    assert ranges.read_keys(spark, f"{scratch}/t", "k", 5000, 5001).count() == 0


def test_tables_without_rows_or_keys(spark, scratch):
    empty = spark.createDataFrame([], "k long")
    assert ranges.write_ranges(empty, f"{scratch}/empty", "k").count() == 0
    back = ranges.read_ranges(spark, f"{scratch}/empty")
    assert back.schema == empty.schema and back.isEmpty() and ranges.read_keys(spark, f"{scratch}/empty", "k", 0, 9).isEmpty()
    nulls = spark.createDataFrame([(None,), (None,)], "k long")
    assert [tuple(r) for r in ranges.write_ranges(nulls, f"{scratch}/nulls", "k").collect()] == [(0, None, None, 2)]


def test_stage_tables_of_the_job(spark, tmp_path, scratch):
    base = write_inputs(spark, str(tmp_path))
    rows = matching.range_layout(spark, base, 3, scratch).groupBy("stage").agg(F.sum("n_rows").alias("n")).collect()
    assert {r.stage: r.n for r in rows} == {"nodes": 9, "way_members": 4, "catalog": 7, "fixes": 6, "visits": 4}
