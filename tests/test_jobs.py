"""Job behaviour: resumable stages, write guards and missing inputs."""

import os

import pytest

from placecast.plans import fix_store, matching
from placecast.plans.inputs import Inputs
from placecast.sources.stages import StageExistsError, scratch_tables

from .fixtures import write_inputs


def test_preprocess_rerun_reuses_completed_stages(spark, tmp_path, scratch):
    base = write_inputs(spark, str(tmp_path))
    first = sorted(map(tuple, matching.preprocess_job(spark, base, scratch).collect()))
    stamp = os.path.getmtime(f"{scratch}/catalog/_SUCCESS")
    os.remove(f"{scratch}/visits/_SUCCESS")  # a stop before the last stage finished
    second = sorted(map(tuple, matching.preprocess_job(spark, base, scratch).collect()))
    assert first == second
    assert os.path.getmtime(f"{scratch}/catalog/_SUCCESS") == stamp


def test_missing_input_fails_instead_of_reusing_stages(spark, tmp_path, scratch):
    base = write_inputs(spark, str(tmp_path / "in"))
    matching.preprocess_job(spark, base, scratch).count()
    with pytest.raises(Exception):
        matching.preprocess_job(spark, str(tmp_path / "missing"), scratch).count()


def test_snapshot_refuses_to_overwrite(spark, tmp_path, scratch):
    base = write_inputs(spark, str(tmp_path))
    out = f"{scratch}/fixes"
    assert fix_store.snapshot_job(spark, base, out).count() == 6
    with pytest.raises(StageExistsError):
        fix_store.snapshot_job(spark, base, out)
    assert fix_store.snapshot_job(spark, base, out, overwrite=True).count() == 6


def test_scratch_tables_are_removed_with_their_block(spark):
    with scratch_tables(spark, "sums") as store:
        stored = store(spark.range(100).groupBy("id").count())
        again = store(stored.groupBy("count").agg({"id": "count"}))
        assert [tuple(r) for r in again.collect()] == [(1, 100)] and again.count() == 1
        folder = os.path.dirname(os.path.dirname(stored.inputFiles()[0].removeprefix("file:")))
        assert os.path.isdir(folder)
    assert not os.path.exists(folder)


def test_fixes_and_places_are_parsed_once_for_a_run(spark, tmp_path):
    base = write_inputs(spark, str(tmp_path))
    inputs = Inputs(spark, base)
    for table, rows in ((inputs.flat_points, 6), (inputs.places, 6)):
        assert table.count() == rows
        assert not any(base in file for file in table.inputFiles())
