"""Fixes recovered from rejected upload bodies.  All bodies are made up, most of them broken on purpose."""

from placecast.operators import recovery

FIX = '{"latitude":"1","longitude":"2","timestamp":"t","accuracy":"a","altitude":"b"}'
CASES = {
    f"[{FIX}]": [],  # accepted, so nothing to recover
    f"[{FIX}, 3, {FIX}]": [0, 2],
    FIX: [0],
    f"{FIX} x": [],
    f"[{FIX}, {FIX}": [0, 1],
    f"[{FIX}, {FIX[:-4]}": [0],
    f"[{FIX}, NaN, {FIX}]": [0],
    f"[{FIX} {FIX}]": [0],
    f" [{FIX}]]": [0],
    f"[{'9' * 5000}, {FIX}]": [1],
    f"[{FIX.replace('1', chr(92) + 'ud800')}, null]": [0],
    '[{"latitude":1}]': [],
    "[": [],
    "": [],
    "not json": [],
}


def test_recovered_positions(spark):
    rows = [(i, 5, None, body) for i, body in enumerate(CASES)] + [(99, None, None, None)]
    df = spark.createDataFrame(rows, "batch_id long, device_id long, received_at timestamp, payload string")
    got = {}
    for r in recovery.recover_fixes(df).collect():
        got.setdefault(r.batch_id, []).append(r.position)
        assert r.longitude == "2" and r.device_id == 5
    assert {i: sorted(got.get(i, [])) for i in range(len(CASES))} == dict(enumerate(CASES.values()))
    assert 99 not in got
