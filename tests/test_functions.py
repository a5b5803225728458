"""Column rules: numbers, tags, POI rule, point text, fix times and ground distance."""

import math

import pytest
from pyspark.sql import functions as F

from placecast.functions import geo, numbers, poi, tags


def test_number_rule(spark):
    rows = [(" 1.5 ",), ("1e-7",), ("abc",), ("51,7",), ("NaN",), ("Infinity",), ("",), (None,), ("-3",), ("+.5",)]
    df = spark.createDataFrame(rows, "x string").select(numbers.parse_number("x").alias("v"))
    assert [r.v for r in df.collect()] == [1.5, 1e-7, None, None, None, None, None, None, -3.0, 0.5]


def test_numbers_are_matched_once_for_each_use(spark):
    raw = spark.createDataFrame([("1e999", "-1e999", "-0.0", "1e308", "90.5")], "a string, b string, c string, d string, e string")
    a, b, c, d, e = raw.select(*[numbers.parse_number(x) for x in raw.columns]).first()
    assert (a, b, str(c), d, e) == (None, None, "-0.0", 1e308, 90.5)
    assert raw.select(numbers.valid_latitude(numbers.parse_number("a")), numbers.valid_latitude(numbers.parse_number("e"))).first() == (False, False)
    kept = raw.select(numbers.parse_number("a").alias("x")).where(numbers.valid_latitude("x"))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(") <= 2  # in the filter and in the result


def test_tag_rule_last_entry_wins_and_invalid_entries_drop(spark):
    df = spark.sql(
        "SELECT array(named_struct('key', X'61', 'value', X'31'), named_struct('key', X'62', 'value', X'33'),"
        " named_struct('key', X'61', 'value', X'32'), named_struct('key', X'63', 'value', X'FF'),"
        " named_struct('key', X'64', 'value', X'C581'), named_struct('key', CAST(NULL AS BINARY), 'value', X'31'))"
        " AS tags UNION ALL SELECT NULL UNION ALL SELECT array()"
    )
    got = [r.m for r in df.select(tags.decode_tags("tags").alias("m")).collect()]
    assert got[0] == {"a": "2", "b": "3", "d": "Ł"}
    assert got[1] is None
    assert got[2] == {}


def test_member_index_keeps_last_entry(spark):
    df = spark.sql(
        "SELECT array(named_struct('index', 0, 'nodeId', 5L), named_struct('index', 1, 'nodeId', 7L),"
        " named_struct('index', 0, 'nodeId', 9L)) AS nodes"
    )
    assert df.select(tags.index_members("nodes").alias("m")).first().m == {0: 9, 1: 7}


def test_poi_rule_is_exact(spark):
    cases = [
        ({"amenity": "cafe", "name": "A"}, True),
        ({"amenity": "Cafe", "name": "A"}, False),
        ({"amenity": "cafe;bar", "name": "A"}, False),
        ({"shop": "no", "name": ""}, True),
        ({"leisure": "ice_rink", "name": "R"}, True),
        ({"leisure": "park", "name": "P"}, False),
        ({"amenity": "cafe"}, False),
    ]
    df = spark.createDataFrame([(m,) for m, _ in cases], "tags map<string,string>")
    got = [r.p for r in df.select(poi.is_poi("tags").alias("p")).collect()]
    assert got == [want for _, want in cases]


def test_point_text_parsing(spark):
    rows = [("POINT (51.75 19.45)",), ("point(51.75   19.45 3)",), ("LINESTRING (0 0, 1 1)",), ("POINT EMPTY",),
            ("POINT (1, 2)",), (None,), ("",), ("  POINT ( 949.5 2 ) ",)]
    df = spark.createDataFrame(rows, "w string").select(geo.wkt_lat("w").alias("a"), geo.wkt_lon("w").alias("b"))
    assert [(r.a, r.b) for r in df.collect()] == [
        (51.75, 19.45), (51.75, 19.45), (None, None), (None, None), (None, None), (None, None), (None, None),
        (949.5, 2.0),
    ]


def test_point_text_round_trips(spark):
    values = [51.75, 19.0, 0.0001, 49.46339731658978, -0.5, 0.1 + 0.2, -179.9999999]
    df = spark.createDataFrame([(v, v) for v in values], "lat double, lon double")
    text = df.select(geo.point_text("lat", "lon").alias("w"), "lat", "lon")
    back = text.select("w", "lat", geo.wkt_lat("w").alias("lat2"), geo.wkt_lon("w").alias("lon2")).collect()
    assert back[0].w == "POINT (51.75 51.75)"
    assert back[1].w == "POINT (19.0 19.0)"
    assert back[2].w == "POINT (0.0001 0.0001)"
    for r in back:
        assert r.lat2 == r.lat and r.lon2 == r.lat
        assert "E" not in r.w and "e" not in r.w


def test_fix_time_rule(spark):
    rows = [("2022-06-01 12:00:00.123Z",), ("null",), ("2022-06-01 12:00:00Z",), ("2022-06-01 12:00:00.1234567Z",),
            (" 2022-06-01 12:00:00.123456Z ",), ("2022-06-01 12:00:00",)]
    got = [r.t for r in spark.createDataFrame(rows, "s string").select(geo.parse_fix_time("s").alias("t")).collect()]
    assert got[0] is not None and got[0].microsecond == 123000
    assert got[1] is None and got[3] is None and got[5] is None
    assert got[4].microsecond == 123456


@pytest.mark.parametrize(
    "a,b,expected",
    [
        ((0.0, 0.0), (0.0, 1.0), 111319.491),
        ((0.0, 0.0), (1.0, 0.0), 110574.389),
        ((0.0, 0.0), (90.0, 0.0), 10001965.729),
        ((51.75, 19.45), (51.75013, 19.45), 14.464),
        ((51.75, 19.45), (51.75, 19.45015), 10.359),
    ],
)
def test_ground_distance_known_lines(spark, a, b, expected):
    df = spark.createDataFrame([(*a, *b)], "a double, b double, c double, d double")
    m = geo.with_ground_metres(df, "a", "b", "c", "d", "m").first().m
    assert m == pytest.approx(expected, abs=1e-3)


def test_ground_distance_edge_cases(spark):
    df = spark.createDataFrame([(5.0, 5.0, 5.0, 5.0), (0.0, 0.0, 0.5, 179.7)], "a double, b double, c double, d double")
    got = [r.m for r in geo.with_ground_metres(df, "a", "b", "c", "d", "m").collect()]
    assert got[0] == 0.0
    assert got[1] is None  # nearly antipodal: the iteration does not converge


def test_short_line_formula_agrees_with_vincenty(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for _ in range(200):
        lat = rnd.uniform(-79, 79)
        lon = rnd.uniform(-179, 179)
        bearing = rnd.uniform(0, 2 * math.pi)
        d = rnd.uniform(0, 2400) / 111000.0
        rows.append((lat, lon, lat + d * math.cos(bearing), lon + d * math.sin(bearing)))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = geo.with_ground_metres(df.withColumn("c", df["c"] + 1e-13), "a", "b", "c", "d", "m")
    out = out.select(geo.short_line_metres("a", "b", "c", "d").alias("s"), "m", "a", "b", "c", "d")
    for r in out.collect():
        assert abs(r.s - r.m) < 1e-3


def test_long_lines_iterate(spark):
    # Lines longer than the closed form's range take the iteration; compare with known long distances.
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (49.4, 14.5, 0.0, 0.0), (80.5, 10.0, 80.5, 10.001)],
                               "a double, b double, c double, d double")
    got = [r.m for r in geo.with_ground_metres(df, "a", "b", "c", "d", "m").collect()]
    assert got[0] == pytest.approx(111319.491, abs=1e-3)
    assert got[1] == pytest.approx(5647251.724, abs=1e-2)
    assert got[2] == pytest.approx(18.435, abs=0.01)


def test_least_metres_is_a_close_lower_bound(spark):
    rows = [(51.75, 19.45, 51.7501, 19.4502), (0.0, 179.9, 0.0, -179.9), (89.9, 0.0, 89.9, 180.0), (51.7, 19.4, 10.0, -60.0), (5.0, 5.0, 5.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    df = geo.with_ground_metres(df, "a", "b", "c", "d", "m").withColumn("low", geo.least_metres("a", "b", "c", "d"))
    for r in df.collect():
        assert 0.98 * r.m <= r.low <= r.m


def test_a_final_newline_is_not_part_of_a_number_time_or_point(spark):
    df = spark.createDataFrame([("1.5\n", "2026-01-01 00:00:00Z\n", "POINT (1 2)\n")], "n string, t string, p string")
    row = df.select(numbers.parse_number("n"), geo.parse_fix_time("t"), geo.wkt_lat("p")).first()
    assert list(row) == [None, None, None]


def test_small_numbers_are_written_without_exponent(spark):
    df = spark.createDataFrame([(1e-30,), (-1.25e-27,), (51.5,)], "x double")
    assert [r[0] for r in df.select(geo.shortest_decimal("x")).collect()] == ["0." + "0" * 29 + "1", "-0." + "0" * 26 + "125", "51.5"]
