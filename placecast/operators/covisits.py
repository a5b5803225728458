"""Place names whose visitors overlap most.

Names with exactly the same visitors form one class, so only classes are
compared: names seen by a single busy device, which would all pair with each
other, are one class.  Pairs of classes are by far the largest table, so they
hold numbers instead of names, and each pair is counted once.  Classes are dealt
into blocks, and each task counts the pairs of two blocks over all devices.  There
are more blocks the more pairs there are, so a task never holds many at a time,
and a device seen everywhere is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.stages import cut_lineage
from . import ordered

BLOCK = 500  # two blocks make about BLOCK * BLOCK pairs


def _first(df: DataFrame, group: str, order: list, n: int, place: str = "place") -> DataFrame:
    ranked = df.withColumn(place, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col(place) <= n)


def _shared_devices(seen: DataFrame) -> DataFrame:
    """Each pair of classes with a common device once (class <= other), with the number of common devices.

    ``seen`` has device_id, class and devices (of the class), each device and class once.
    """
    n = F.count("class").cast("double")
    pairs = seen.groupBy("device_id").agg((n * n).alias("pairs")).agg(F.sum("pairs")).first()[0] or 0
    blocks = max(1, math.ceil(math.sqrt(pairs) / BLOCK))
    block = F.pmod(F.xxhash64("class"), F.lit(blocks)).cast("int").alias("block")
    left = seen.groupBy("device_id", block).agg(F.collect_list(F.struct("class", "devices")).alias("classes"))
    right = left.select("device_id", F.col("block").alias("other_block"), F.col("classes").alias("others"))
    met = left.join(right, "device_id").where("block <= other_block").repartition(blocks * (blocks + 1) // 2, "block", "other_block")

    # Two blocks meet in one task, so their pairs are made and counted there without being sent.
    both = ["block", "other_block"]
    pairs = met.select(*both, "others", F.inline("classes")).select(
        *both, "class", "devices", F.inline("others").alias("other", "other_devices")
    )
    in_order = F.col("class") <= F.col("other")
    pairs = pairs.where(in_order | (F.col("block") < F.col("other_block")))
    counted = pairs.groupBy(*both, "class", "devices", "other", "other_devices").agg(F.count(F.lit(1)).alias("shared_devices"))
    turned = {"class": "other", "devices": "other_devices", "other": "class", "other_devices": "devices"}
    return counted.select(*[F.when(in_order, F.col(a)).otherwise(F.col(b)).alias(a) for a, b in turned.items()], "shared_devices")


def covisited_names(pairs: DataFrame, k: int = 10) -> DataFrame:
    """For each name, the ``k`` names with the most similar sets of devices (Jaccard), ties to the smaller name.

    ``pairs`` holds device_id and name; repeated pairs count once, and pairs
    with a null take no part.  Returns name, rank, other_name, shared_devices
    and similarity; names that share no device with another have no row.
    """
    pairs = cut_lineage(pairs.select("device_id", "name").dropna().distinct(), "device-names")
    # Two 64-bit sums tell a name's set of devices, however many they are.
    visitors = ["devices", "mark", "other_mark"]
    sets = pairs.groupBy("name").agg(
        F.count("device_id").alias("devices"), F.bit_xor(F.xxhash64("device_id")).alias("mark"),
        F.bit_xor(F.xxhash64(F.lit("other"), "device_id")).alias("other_mark"),
    )
    classes = sets.groupBy(*visitors).agg(F.min("name").alias("first_name"))
    # Numbers in the order of the names, so that ties go the same way.
    numbered = ordered.dense_index(classes.select("first_name"), ["first_name"], out="class")
    classes = classes.join(numbered, "first_name")
    names = cut_lineage(sets.join(classes, visitors).select("name", "first_name", "class", "devices"), "name-classes")

    seen = pairs.join(names.where(F.col("name") == F.col("first_name")), "name").select("device_id", "class", "devices")
    once = _shared_devices(seen)
    there = F.struct("class", "other", "shared_devices", "devices", "other_devices")
    back = F.struct(F.col("other").alias("class"), F.col("class").alias("other"), "shared_devices",
                    F.col("other_devices").alias("devices"), F.col("devices").alias("other_devices"))
    shared = once.select(F.inline(F.when(F.col("class") == F.col("other"), F.array(there)).otherwise(F.array(there, back))))
    similarity = F.col("shared_devices") / (F.col("devices") + F.col("other_devices") - F.col("shared_devices"))
    best_first = F.desc("similarity")
    # A name is in its own class, so k + 1 names of each class and k + 1 classes are enough.
    near = _first(shared.withColumn("similarity", similarity), "class", [best_first, "other"], k + 1)
    names = names.drop("first_name")
    members = _first(names, "class", ["name"], k + 1).select(F.col("class").alias("other"), F.col("name").alias("other_name"))
    listed = _first(near.drop("place").join(members, "other"), "class", [best_first, "other_name"], k + 1)
    lists = listed.groupBy("class").agg(
        F.sort_array(F.collect_list(F.struct("place", "other_name", "shared_devices", "similarity"))).alias("others")
    )
    others = F.slice(F.filter("others", lambda o: o["other_name"] != F.col("name")), 1, k)
    rows = names.join(lists, "class").select("name", F.posexplode(others).alias("at", "o"))
    return rows.select("name", (F.col("at") + 1).alias("rank"), "o.other_name", "o.shared_devices", "o.similarity")
