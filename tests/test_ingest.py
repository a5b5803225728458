"""Upload batch validation, ingest keys, export round trip and the ingest job's rerun guard."""

import json

from placecast.operators import ingest
from placecast.plans import fix_store
from placecast.sources import tables

from .fixtures import write_inputs

# Made-up upload bodies for the tests.
GOOD = '{"latitude":"1","longitude":"2","timestamp":"t","accuracy":"a","altitude":"b"}'
CASES = [
    (1, f"[{GOOD}]", True, 1),
    (2, '[{"latitude":"1","longitude":"2","timestamp":"t","accuracy":"a"}]', False, None),
    (3, "not json", False, None),
    (4, GOOD, False, None),
    (5, '[{"latitude":{"a":1},"longitude":"2","timestamp":"t","accuracy":"a","altitude":"b"}]', False, None),
    (6, "[]", True, 0),
    (7, f'[{GOOD[:-1]}, "extra": 5}}, {GOOD}]', True, 2),
    (8, '[{"latitude":null,"longitude":"2","timestamp":"t","accuracy":"a","altitude":"b"}]', False, None),
    (9, f"[{GOOD}, 3]", False, None),
    (10, f"[\n  {GOOD}\n]", True, 1),
]


def test_validation_cases(spark):
    df = spark.createDataFrame([(b, p) for b, p, _, _ in CASES], "batch_id long, payload string")
    got = {r.batch_id: (r.accepted, r.n_fixes) for r in ingest.validate(df).collect()}
    assert got == {b: (a, n) for b, _, a, n in CASES}


def test_ingest_keys_follow_arrival_order(spark):
    import datetime

    t = datetime.datetime(2026, 1, 1)
    batches = spark.createDataFrame(
        [(5, 1, t + datetime.timedelta(seconds=9), f"[{GOOD}, {GOOD}]"), (9, 1, t, f"[{GOOD}]"), (7, 2, t, "oops")],
        tables.UPLOAD_BATCHES,
    )
    store = spark.createDataFrame([(40,), (41,)], "id long")
    rows = sorted(ingest.ingest(batches, store).collect(), key=lambda r: r.id)
    assert [(r.batch_id, r.position) for r in rows] == [(9, 0), (5, 0), (5, 1)]
    assert rows[0].id > 41 and len({r.id for r in rows}) == 3
    assert rows[1].latitude == "1" and rows[1].altitude == "b"


def test_export_round_trips_through_validation(spark, tmp_path):
    base = write_inputs(spark, str(tmp_path))
    exported = fix_store.export_upload_batches(spark, base, size=4)
    rows = exported.collect()
    assert sorted((r.device_id or -1, r.seq, r.n_fixes) for r in rows) == [(-1, 0, 1), (11, 0, 3), (12, 0, 2)]
    parsed = json.loads([r for r in rows if r.device_id == 12][0].payload)
    assert parsed[0]["latitude"] == "51.77" and parsed[1]["accuracy"] == "-3"
    nulls = json.loads([r for r in rows if r.device_id is None][0].payload)
    assert nulls[0]["accuracy"] is None
    checked = ingest.validate(exported.withColumnRenamed("seq", "batch_id"))
    assert {r.accepted for r in checked.collect()} == {False, True}  # the null accuracy rejects its batch


def test_ingest_job_rerun_adds_nothing(spark, tmp_path, scratch):
    base = write_inputs(spark, str(tmp_path))
    first = fix_store.ingest_upload_batches(spark, base, workdir=scratch).count()
    second = fix_store.ingest_upload_batches(spark, base, workdir=scratch).count()
    assert first == second == 1
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 2


def test_text_after_the_array_rejects_and_repeated_names_do_not(spark):
    # Made-up upload bodies; most are broken on purpose.
    fix = '{"latitude":"1","longitude":"2","timestamp":"t","accuracy":"3","altitude":"4","x":1,"x":2}'
    again = '{"latitude":"0","longitude":"2","timestamp":"t","accuracy":"3","altitude":"4","latitude":"9"}'
    bodies = [f"[{fix}]", f"[{fix}] x", f"[{fix}]]", f"[{fix}][{fix}]", f"[{fix}],[{fix}]", f"[{again}]", "[]", f" [{fix}]\n"]
    df = spark.createDataFrame([(i, 1, None, b) for i, b in enumerate(bodies)], "batch_id long, device_id long, received_at timestamp, payload string")
    got = {r.batch_id: r.accepted for r in ingest.validate(df).collect()}
    assert [got[i] for i in range(len(bodies))] == [True, False, False, False, False, True, True, True]
    fixes = ingest.explode_fixes(ingest.with_acceptance(df).where("accepted"))
    assert [r.latitude for r in fixes.where("batch_id = 5").collect()] == ["9"]
