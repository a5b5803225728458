"""Keeping a finished recommender up to date with newly received uploads.

A recommender lives in one work folder: the stage tables of preprocessing and
training, the saved model, and what later refreshes add.  Every refresh is numbered by
the highest store key it covers:

    store_appends/, quarantine/   accepted fixes and rejected batches of all uploads
    new_visits/<key>              visits of the fixes up to this key that earlier refreshes had not covered
    models/<key>/ratings, items, model
                                  ratings over all visits up to this key, and what was trained on them

A stage that stopped half-way has no end marker and is written again.  Readers take the model and
the dictionary of the newest finished number, so they change together, and a refresh without new fixes changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import fixes, ratings, visits
from ..sources.stages import finished_parts, is_complete, materialize, new_run_dir, path_exists
from .fix_store import ingest_job
from .matching import preprocess_job
from .training import train_and_save, training_job


def first_build(spark: SparkSession, base_dir: str, workdir: str, seed: int = 0) -> None:
    """Preprocess and train from the stored fixes, unless the work folder already holds a finished recommender."""
    model = f"{workdir}/model"
    if is_complete(spark, f"{model}/items"):
        return
    found = preprocess_job(spark, base_dir, f"{workdir}/preprocess")
    catalog = spark.read.parquet(f"{workdir}/preprocess/catalog")
    training_job(spark, catalog, found, model, f"{workdir}/training", seed, overwrite=path_exists(spark, model))


def current_model(spark: SparkSession, workdir: str) -> str:
    """Folder of the newest finished model and its dictionary, for ``ratings.load_model``."""
    parts = finished_parts(spark, f"{workdir}/models", last="items")
    return f"{workdir}/models/{parts[-1]}" if parts else f"{workdir}/model"


def match_new_fixes(spark: SparkSession, workdir: str) -> int | None:
    """Match the appended fixes that no refresh has covered; returns the highest key covered by now."""
    appended = spark.read.parquet(f"{workdir}/store_appends")
    covered = max(finished_parts(spark, f"{workdir}/new_visits"), default=None)
    fresh = appended if covered is None else appended.where(F.col("id") > covered)
    last = fresh.agg(F.max("id")).first()[0]
    if last is None:
        return covered
    catalog = spark.read.parquet(f"{workdir}/preprocess/catalog")
    points = fixes.flat_points(fixes.fix_points(fresh.where(F.col("id") <= last)))
    found = visits.detect(points, catalog).select(*visits.VISIT_COLUMNS, *visits.SOURCE_COLUMNS)
    materialize(found, f"{workdir}/new_visits/{last}")
    return last


def new_visits(spark: SparkSession, workdir: str) -> DataFrame | None:
    """All visits that refreshes have added to the first build's; none before the first refresh."""
    parts = [spark.read.parquet(f"{workdir}/new_visits/{n}") for n in finished_parts(spark, f"{workdir}/new_visits")]
    return reduce(DataFrame.unionByName, parts) if parts else None


def refresh_job(spark: SparkSession, base_dir: str, workdir: str, seed: int = 0) -> DataFrame:
    """Ingest uploads, match their fixes, and retrain on all visits; one row per item with its ratings before and now."""
    first_build(spark, base_dir, workdir, seed)
    ingest_job(spark, base_dir, f"{workdir}/store_appends", f"{workdir}/quarantine")
    covered = match_new_fixes(spark, workdir)
    before = spark.read.parquet(f"{workdir}/training/ratings").select("item_id", F.col("rating").cast("long").alias("visits_before"))
    items = spark.read.parquet(f"{workdir}/model/items")
    added = new_visits(spark, workdir)
    counts = visits.counts_by_name(added) if added is not None else items.select("name", F.lit(0).alias("visits")).limit(0)
    new = F.coalesce("visits", F.lit(0)).cast("long")
    rated = items.join(before, "item_id").join(counts, "name", "left").select(
        F.lit(ratings.SHARED_USER).alias("user_id"), "item_id", "name", "visits_before", new.alias("visits_new"),
        (F.col("visits_before") + new).cast("double").alias("rating"),
    )
    if covered is not None and covered not in finished_parts(spark, f"{workdir}/models", last="items"):
        folder = f"{workdir}/models/{covered}"
        train_and_save(items, materialize(rated, f"{folder}/ratings").select("user_id", "item_id", "rating"), folder, seed, overwrite=True)
    model, _ = ratings.load_model(spark, current_model(spark, workdir))
    return ratings.predict(model, rated).select("item_id", "name", "visits_before", "visits_new", "rating", "prediction")


def refresh_recommender(spark: SparkSession, base_dir: str, workdir: str | None = None, seed: int = 0) -> DataFrame:
    """Bring the recommender in ``workdir`` (built first if there is none) up to date with the received uploads."""
    return refresh_job(spark, base_dir, workdir or new_run_dir(spark, "refresh"), seed)
