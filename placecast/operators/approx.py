"""Approximate reports that stay cheap at very large scale.

* distinct devices per place name: HyperLogLog++ (``approx_count_distinct``)
* accuracy quantiles per device: Greenwald-Khanna style ``percentile_approx``
* most visited names: a frequent-items sketch (``approx_top_k``), so no full
  count per name is ever shuffled; with ``counters`` counters every estimate is
  within ``3.5 * total / counters`` of its true count
* nearly nearest place: branch-and-bound with eager pruning (``spatial``)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_number
from . import spatial

HLL_RELATIVE_SD = 0.02
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_COUNTERS = 10_000


def distinct_devices_per_name(visits_with_device: DataFrame) -> DataFrame:
    v = visits_with_device.where(F.col("device_id").isNotNull())
    return v.groupBy("name").agg(
        F.approx_count_distinct("device_id", HLL_RELATIVE_SD).cast("long").alias("devices_est")
    )


def accuracy_quantiles(raw: DataFrame) -> DataFrame:
    acc = parse_number("accuracy")
    rows = raw.select("device_id", acc.alias("accuracy")).where(
        F.col("device_id").isNotNull() & F.col("accuracy").isNotNull() & (F.col("accuracy") >= 0)
    )
    q = F.percentile_approx("accuracy", F.array(F.lit(0.5), F.lit(0.9)), QUANTILE_ACCURACY)
    return rows.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "device_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def top_names_approx(visits: DataFrame, k: int = 20, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Up to k names with the largest estimated visit counts."""
    top = visits.agg(F.expr(f"approx_top_k(name, {int(k)}, {int(counters)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("name"), F.col("count").alias("visits_est"))


def nearly_nearest(fixes: DataFrame, index: spatial.PointIndex, ratio: float = 1.1) -> DataFrame:
    """One place per fix within ``ratio`` times the minimum planar distance."""
    return spatial.nearest(fixes, index, "fix_lat", "fix_lon", approx_ratio=ratio)
