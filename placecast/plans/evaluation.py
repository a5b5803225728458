"""The evaluation job: does the per-device model predict new places better than popularity?"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation
from ..sources.stages import cut_lineage
from .inputs import Inputs
from .matching import PREPROCESS_VISITS_SQL
from .fix_store import fix_time_sql
from .training import ITEM_DICTIONARY_SQL, device_model_of

log = logging.getLogger(__name__)

# Held-out names and hits of popularity, without the model (DuckDB dialect, used by the tests).
POPULARITY_HITS_SQL = f"""
WITH v AS (
  SELECT g.device_id, v.name, {fix_time_sql('g.timestamp')} AS fix_time
  FROM ({PREPROCESS_VISITS_SQL}) v JOIN gps_scanpoints g ON g.id = v.fix_id WHERE g.device_id IS NOT NULL
), f AS (SELECT device_id, name, min(fix_time) AS first FROM v WHERE fix_time IS NOT NULL GROUP BY ALL),
h AS (SELECT device_id, name AS held_out FROM f
      QUALIFY count(*) OVER (PARTITION BY device_id) > 1 AND row_number() OVER (PARTITION BY device_id ORDER BY first DESC, encode(name)) = 1),
t AS (SELECT v.device_id, v.name FROM v ANTI JOIN h ON h.device_id = v.device_id AND h.held_out = v.name WHERE fix_time IS NOT NULL),
c AS (SELECT d.name, count(t.name) AS visits FROM ({ITEM_DICTIONARY_SQL}) d LEFT JOIN t USING (name) GROUP BY d.name),
r AS (SELECT h.device_id, h.held_out, c.name, row_number() OVER (PARTITION BY h.device_id ORDER BY c.visits DESC, encode(c.name)) AS rank
      FROM h, c WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.device_id = h.device_id AND t.name = c.name))
SELECT device_id, held_out, rank <= 10 AS popular_hit FROM r WHERE name = held_out
"""


def evaluate(visits: DataFrame, items: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """Per device with two visited names or more: held_out, popular_hit and model_hit (is it among the first ``n`` new names?).

    ``visits`` holds device_id, name and timestamp; rows without a device or a valid time take no part.  A name that no
    other device has visited has no score and counts as ranked last.
    """
    timed = cut_lineage(evaluation.with_time(visits), "timed")
    held = cut_lineage(evaluation.last_discoveries(timed), "held_out")
    pairs = held.select("device_id", F.col("held_out").alias("name"))
    counts = timed.groupBy("device_id", "name").agg(F.count(F.lit(1)).alias("visits")).join(pairs, ["device_id", "name"], "left_anti")
    counts = cut_lineage(counts, "training_counts")
    popular = evaluation.popularity_positions(held, counts, items)
    result = held.join(popular.select("device_id", (F.col("before") < n).alias("popular_hit")), "device_id")
    if counts.isEmpty():
        return result.withColumn("model_hit", F.lit(False))
    trained = device_model_of(items, counts, seed)
    numbered = lambda df: df.join(trained.devices, "device_id").join(items, "name").select(F.col("user_idx").cast("int").alias("user_id"), "item_id")
    ranked = evaluation.score_positions(trained.model, numbered(pairs), numbered(counts)).join(trained.devices, F.col("user_id") == F.col("user_idx"))
    hits = ranked.select("device_id", (F.col("before") < n).alias("hit"))
    return result.join(hits, "device_id", "left").select("device_id", "held_out", "popular_hit", F.coalesce("hit", F.lit(False)).alias("model_hit"))


def evaluate_recommender(spark: SparkSession, base_dir: str, n: int = 10, seed: int = 0) -> DataFrame:
    """Hold out each device's latest discovery and report how often popularity and the model recommend it."""
    inp = Inputs(spark, base_dir)
    rows = cut_lineage(evaluate(inp.visits, inp.items, n, seed), "evaluation")
    devices, popular, model = rows.agg(F.count(F.lit(1)), F.avg(F.col("popular_hit").cast("int")), F.avg(F.col("model_hit").cast("int"))).first()
    if devices:
        log.info("hits among the first %d: model %.3f, popularity %.3f of %d devices", n, model, popular, devices)
        print(f"hits among the first {n}: model {model:.3f}, popularity {popular:.3f} of {devices} devices")
    return rows
