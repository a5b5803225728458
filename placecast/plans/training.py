"""The training job (catalog and visits to a saved model) and model reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ordered, osm, ratings, visits
from ..sources.stages import cut_lineage, materialize, new_run_dir
from .catalog import CATALOG_SQL, DISTINCT_POI_NAMES_SQL
from .inputs import Inputs
from .matching import VISIT_COUNTS_SQL

log = logging.getLogger(__name__)

# ----------------------------------------------------------------------------- SQL stating each report (DuckDB dialect, used by the tests)
ITEM_DICTIONARY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY encode(name)) - 1 AS INTEGER) AS item_id, name
FROM (SELECT DISTINCT name FROM ({CATALOG_SQL}))
"""

RATING_TABLE_SQL = f"""
SELECT CAST(0 AS INTEGER) AS user_id, d.item_id, CAST(coalesce(c.visits, 0) AS DOUBLE) AS rating
FROM ({ITEM_DICTIONARY_SQL}) d LEFT JOIN ({VISIT_COUNTS_SQL}) c USING (name)
"""

TOP_PLACES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY visits DESC, encode(name)) AS INTEGER) AS rank, name, visits
FROM (SELECT d.name, coalesce(c.visits, 0) AS visits
      FROM ({ITEM_DICTIONARY_SQL}) d LEFT JOIN ({VISIT_COUNTS_SQL}) c USING (name))
ORDER BY visits DESC, encode(name) LIMIT 5
"""

UNVISITED_PLACES_SQL = f"""
SELECT d.item_id, d.name, n.n_branches
FROM ({ITEM_DICTIONARY_SQL}) d LEFT JOIN ({DISTINCT_POI_NAMES_SQL}) n USING (name)
WHERE d.name NOT IN (SELECT name FROM ({VISIT_COUNTS_SQL}))
"""


class TrainedModel:
    """A trained model with the dictionary and ratings it was trained on."""

    def __init__(self, model, items: DataFrame, rating_rows: DataFrame, counts: DataFrame):
        self.model = model
        self.items = items
        self.ratings = rating_rows
        self.counts = counts

    def predictions(self) -> DataFrame:
        return ratings.predict(self.model, self.ratings)


def train_from(inp: Inputs, seed: int = 0) -> TrainedModel:
    """Train on the inputs' rating table; the table is written first so ALS never re-runs matching."""
    items = inp.items
    counts = inp.visit_counts
    rating_rows = cut_lineage(ratings.rating_table(items, counts), "ratings")
    return TrainedModel(ratings.train(rating_rows, seed), items, rating_rows, counts)


# ----------------------------------------------------------------------------- jobs

def training_job(spark: SparkSession, catalog: DataFrame, visit_rows: DataFrame, model_path: str,
                 workdir: str, seed: int = 0, overwrite: bool = False, reuse: bool = True) -> DataFrame:
    """Dictionary, ratings, model, training error and saved model from a catalog and a visit table.

    Writes the item dictionary, prints the top five places, trains, reports the
    training mean squared error and saves model and dictionary together
    (refusing to replace a saved model unless ``overwrite``).  Returns one row
    per item with its rating and the saved model's prediction.
    """
    items = materialize(ratings.item_dictionary(catalog), f"{workdir}/items", reuse)
    rating_rows = materialize(ratings.rating_table(items, visits.counts_by_name(visit_rows)), f"{workdir}/ratings", reuse)
    return train_and_save(items, rating_rows, model_path, seed, overwrite)


def train_and_save(items: DataFrame, rating_rows: DataFrame, model_path: str, seed: int = 0, overwrite: bool = False) -> DataFrame:
    """Train on stored ratings, report, and save the model with its dictionary; returns items with ratings and the saved model's predictions."""
    spark = items.sparkSession
    counts = rating_rows.join(items, "item_id").select("name", F.col("rating").cast("long").alias("visits"))
    for row in ratings.top_places(items, counts, 5).collect():
        log.info("top place %d: %s (%d visits)", row["rank"], row["name"], row["visits"])
        print(f"{row['rank']}. {row['name']}: {row['visits']} visits")
    model = ratings.train(rating_rows, seed)
    mse = ratings.training_mse(ratings.predict(model, rating_rows)).first()
    log.info("training mean squared error %.6g over %d ratings", mse["mse"], mse["n"])
    print(f"training MSE = {mse['mse']} over {mse['n']} ratings")
    ratings.save_model(model, items, model_path, overwrite=overwrite)
    saved, saved_items = ratings.load_model(spark, model_path)
    scored = ratings.predict(saved, rating_rows)
    return saved_items.join(scored.select("item_id", "rating", "prediction"), "item_id", "inner").select(
        "item_id", "name", "rating", "prediction"
    )


# ----------------------------------------------------------------------------- entry points

def item_dictionary(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Dense item ids over the catalog names in byte order, written as the dictionary table."""
    path = out_path or f"{new_run_dir(spark, 'items')}/items"
    return materialize(ratings.item_dictionary(Inputs(spark, base_dir).catalog), path, reuse=False)


def rating_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shared user's rating of every item (visit count, 0 when never visited)."""
    inp = Inputs(spark, base_dir)
    return ratings.rating_table(inp.items, inp.visit_counts)


def top_places(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k most visited place names."""
    inp = Inputs(spark, base_dir)
    return ratings.top_places(inp.items, inp.visit_counts, k)


def unvisited_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items no fix ever visited, with their branch counts."""
    inp = Inputs(spark, base_dir)
    return ratings.unvisited(inp.items, inp.visit_counts, osm.distinct_names(inp.pois))


def train_als_single_user(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Item factors and the shared user's predictions of the explicit model."""
    trained = train_from(Inputs(spark, base_dir), seed)
    return ratings.item_factors(trained.model, trained.predictions())


def predict_ratings(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Model score of every rating-table pair."""
    trained = train_from(Inputs(spark, base_dir), seed)
    return trained.predictions().select("user_id", "item_id", "rating", "prediction")


def model_training_mse(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Mean squared error of the model on its own training ratings."""
    trained = train_from(Inputs(spark, base_dir), seed)
    return ratings.training_mse(trained.predictions())


def recommend_items(spark: SparkSession, base_dir: str, n: int = 10, seed: int = 0) -> DataFrame:
    """Top-n items per known user by model score."""
    trained = train_from(Inputs(spark, base_dir), seed)
    return ratings.recommend(trained.model, ratings.known_users(trained.model), n).select(
        "user_id", "rank", "item_id", "score"
    )


def persist_and_reload_model(spark: SparkSession, base_dir: str, path: str | None = None, seed: int = 0) -> DataFrame:
    """Save model and dictionary together, reload both, and score before and after."""
    path = path or f"{new_run_dir(spark, 'model')}/model"
    trained = train_from(Inputs(spark, base_dir), seed)
    before = cut_lineage(trained.predictions().select("item_id", F.col("prediction").alias("before")), "predictions")
    ratings.save_model(trained.model, trained.items, path)
    model, loaded_items = ratings.load_model(spark, path)
    after = ratings.predict(model, trained.ratings).select("item_id", F.col("prediction").alias("after"))
    return loaded_items.join(before, "item_id").join(after, "item_id").select("item_id", "name", "before", "after")


def build_als_model(spark: SparkSession, base_dir: str, workdir: str | None = None, seed: int = 0) -> DataFrame:
    """The whole training job from the raw inputs; returns items with ratings and saved-model predictions."""
    workdir = workdir or new_run_dir(spark, "training")
    inp = Inputs(spark, base_dir)
    return training_job(spark, inp.catalog, inp.visits, f"{workdir}/model", workdir, seed)


def train_als_implicit_per_device(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Implicit-feedback model with one user per device; returns each device's learned factor."""
    dm = device_model(Inputs(spark, base_dir), seed)
    factors = dm.model.userFactors.select(F.col("id").cast("long").alias("user_idx"), "features")
    return factors.join(dm.devices, "user_idx").select("device_id", "features")


class DeviceModel:
    """Implicit model over per-device visit counts, with its device and item dictionaries."""

    def __init__(self, model, devices: DataFrame, items: DataFrame):
        self.model = model
        self.devices = devices  # device_id, user_idx
        self.items = items


def device_model(inp: Inputs, seed: int = 0) -> DeviceModel:
    return device_model_of(inp.items, visits.counts_by_device(inp.visits), seed)


def device_model_of(items: DataFrame, per_device: DataFrame, seed: int = 0) -> DeviceModel:
    """Implicit model of visits by device and name; device ids are 64-bit, so each device gets a dense model user index first."""
    devices = ordered.dense_index(per_device.select("device_id").distinct(), ["device_id"], out="user_idx")
    rows = per_device.join(devices, "device_id").join(items, "name").select(
        F.col("user_idx").cast("int").alias("user_id"), "item_id", F.col("visits").cast("double").alias("rating")
    )
    rows = cut_lineage(rows, "device_ratings")
    model = ratings.als(seed, implicit=True).fit(rows)
    return DeviceModel(model, cut_lineage(devices, "devices"), items)


def recommend_for_devices(spark: SparkSession, base_dir: str, n: int = 10, seed: int = 0) -> DataFrame:
    """Top-n place names for every device from the per-device implicit model."""
    dm = device_model(Inputs(spark, base_dir), seed)
    recs = ratings.recommend(dm.model, ratings.known_users(dm.model), n)
    return (
        recs.join(dm.devices, recs["user_id"] == dm.devices["user_idx"])
        .join(dm.items, "item_id")
        .select("device_id", "rank", "item_id", "name", "score")
    )
