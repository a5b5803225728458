"""Testing recommendations on visits that the model has not seen.

From each device with at least two visited names, the name that it discovered last is
held out.  A recommender is good if that name stands near the top of those the
device has not visited before.  Positions are counted, not listed: how many
candidates stand before the held-out name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import parse_fix_time
from . import ordered

#: Items whose factors one pass broadcasts.
ITEMS_PER_PASS = 500_000


def with_time(visits: DataFrame) -> DataFrame:
    """(device_id, name, fix_time) of visits that have all of them; one row for each visit row."""
    return visits.select("device_id", "name", parse_fix_time("timestamp").alias("fix_time")).dropna()


def last_discoveries(timed: DataFrame) -> DataFrame:
    """(device_id, held_out): the name whose first visit is the device's latest, ties to the smallest; for two names or more."""
    first = timed.groupBy("device_id", "name").agg(F.min("fix_time").alias("first"))
    latest_first = F.struct(-F.unix_micros("first"), "name")
    return first.groupBy("device_id").agg(F.count("name").alias("n"), F.min_by("name", latest_first).alias("held_out")).where("n > 1").drop("n")


def popularity_positions(held: DataFrame, counts: DataFrame, items: DataFrame) -> DataFrame:
    """(device_id, before): names that more training visits (``counts`` by device and name) put before the held-out one and that the device has not visited."""
    visits = items.select("name").join(counts.groupBy("name").agg(F.sum("visits").alias("visits")), "name", "left")
    ranked = ordered.dense_index(visits.select("name", (-F.coalesce("visits", F.lit(0))).alias("less")), ["less", "name"], out="place").drop("less")
    placed = held.join(ranked, F.col("held_out") == F.col("name")).select("device_id", F.col("place").alias("before_all"))
    known = counts.join(ranked, "name").join(placed, "device_id").where("place < before_all").groupBy("device_id").agg(F.count("name").alias("known"))
    return placed.join(known, "device_id", "left").select("device_id", (F.col("before_all") - F.coalesce("known", F.lit(0))).alias("before"))


def _dot(a: str, b: str) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda s, x: s + x)


def score_positions(model: ALSModel, held: DataFrame, known: DataFrame) -> DataFrame:
    """(user_id, before): items the model scores above the user's held-out one and that are not among its ``known``.

    Both tables hold user_id and item_id, each pair once.  Users or held-out items
    without factors are left out.
    """
    users = model.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("u"))
    factors = model.itemFactors.select(F.col("id").alias("item_id"), F.col("features").alias("i"))
    # Sums in another order may differ in the last digits.
    score = _dot("u", "i")
    own = held.join(users, "user_id").join(factors, "item_id").select("user_id", "u", (score + F.abs(score) * 1e-9).alias("own"))
    passes = -(-factors.count() // ITEMS_PER_PASS)
    better = own.select("user_id", F.lit(0).cast("long").alias("n"))
    for turn in range(passes):
        block = factors.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).select("i").toPandas()
        if not len(block):
            continue
        shared = held.sparkSession.sparkContext.broadcast(np.array(block["i"].tolist(), float).T)

        def count_better(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for b in batches:
                for at in range(0, len(b), 16):
                    part = b.iloc[at : at + 16]
                    scores = np.array(part["u"].tolist(), float) @ shared.value
                    yield pd.DataFrame({"user_id": part["user_id"], "n": (scores > part["own"].to_numpy()[:, None]).sum(axis=1)})

        better = better.union(own.mapInPandas(count_better, "user_id int, n long"))
    seen = known.join(own, "user_id").join(factors, "item_id").where(_dot("u", "i") > F.col("own")).select("user_id", F.lit(-1).cast("long").alias("n"))
    return better.union(seen).groupBy("user_id").agg(F.sum("n").alias("before"))
