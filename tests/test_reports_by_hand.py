"""Reports on the hand-made tables of the fixtures, with results worked out by hand."""

import datetime
import os

import pytest

from placecast.plans import fix_store, streams
from placecast.sources.tables import SCANPOINTS

from .fixtures import FIXES, write_inputs


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_inputs(spark, str(tmp_path_factory.mktemp("by_hand")))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_listing_and_lookup(spark, base):
    assert [r.id for r in fix_store.list_scanpoints(spark, base, 2).collect()] == [1, 2]
    assert rows(fix_store.list_scanpoints(spark, base, 1000)) == sorted(FIXES, key=repr)
    assert fix_store.list_scanpoints(spark, base, 0).isEmpty() and fix_store.list_scanpoints(spark, base, -1).isEmpty()
    wanted = spark.createDataFrame([(2,), (2,), (None,), (99,), (6,)], "id long")
    assert rows(fix_store.lookup_scanpoints(spark, base, wanted)) == [FIXES[1], FIXES[5]]


def test_fix_times_and_accuracies(spark, tmp_path):
    text = "2026-03-01 10:00:{:02d}Z"
    fixes = [(1, "0", "0", text.format(5), "1", "0", 7), (2, "0", "0", text.format(3), "2", "0", 7), (3, "0", "0", "null", "3", "0", 7),
             (4, "0", "0", text.format(5), "-1", "0", 7), (5, "0", "0", text.format(1), "4", "0", None), (6, "0", "0", text.format(1), "x", "0", 8)]
    spark.createDataFrame(fixes, SCANPOINTS).write.parquet(f"{tmp_path}/gps_scanpoints.parquet")
    got = {r.id: (r.fix_time and r.fix_time.second, r.out_of_order) for r in fix_store.parse_fix_times(spark, str(tmp_path)).collect()}
    assert got == {1: (5, False), 2: (3, True), 3: (None, False), 4: (5, False), 5: (1, False), 6: (1, False)}
    assert rows(fix_store.approx_accuracy_quantiles(spark, str(tmp_path))) == [(7, 3, 2.0, 3.0)]


def test_streamed_reports(spark, base):
    hour, fixed = datetime.datetime(2026, 3, 2, 7), datetime.datetime(2026, 3, 2, 7, 59)
    assert rows(streams.stream_hourly_fix_counts(spark, base)) == [(11, hour, 1)]
    assert rows(streams.upload_delay_by_device(spark, base)) == [(11, 1, 60.0, 0)]
    assert [r[:4] for r in rows(streams.stream_detect_visits(spark, base))] == [(1, 0, 5, "Chain")] * 2
    assert rows(streams.stream_visit_counts(spark, base)) == [("Chain", 2)]
    assert rows(streams.stream_place_stays(spark, base)) == [(11, "Chain", fixed, fixed, 1)]
