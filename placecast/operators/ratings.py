"""Items, ratings and the matrix-factorisation model.

Each distinct place name is one item: all branches of a chain share it, and
spelling or case variants are different items.  Item ids are dense and follow
the names' UTF-8 byte order, so a catalog always yields the same ids; the
dictionary is saved next to the model so ids and names stay paired.

The recommender has one shared user (id 0) whose rating of an item is its
visit count; never-visited items are rated 0.  The model is Spark ML's ALS in
explicit mode with rank 10, 10 iterations, 16 user and item blocks and a
regularisation of 0.01 (scaled by each user's and item's rating count).
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.stages import StageExistsError, path_exists
from . import ordered

SHARED_USER = 0
ALS_RANK = 10
ALS_ITERATIONS = 10
ALS_REG = 0.01
ALS_BLOCKS = 16


def item_dictionary(catalog: DataFrame) -> DataFrame:
    """Dense 0-based item ids in ascending byte order of the distinct catalog names.

    The index is computed over range-partitioned chunks (no single-task global
    window), so it scales with the number of names.
    """
    names = catalog.select("name").distinct()
    indexed = ordered.dense_index(names, ["name"], out="item_id")
    return indexed.select(F.col("item_id").cast("int").alias("item_id"), "name")


def rating_table(items: DataFrame, counts: DataFrame) -> DataFrame:
    """One rating per item for the shared user: its visit count, or 0 when never visited."""
    joined = items.join(counts, "name", "left")
    return joined.select(
        F.lit(SHARED_USER).cast("int").alias("user_id"),
        "item_id",
        F.coalesce(F.col("visits").cast("double"), F.lit(0.0)).alias("rating"),
    )


def top_places(items: DataFrame, counts: DataFrame, k: int = 5) -> DataFrame:
    """The k most visited names (zero for unvisited), ties by name byte order, with 1-based rank."""
    ranked = (
        items.join(counts, "name", "left")
        .select("name", F.coalesce(F.col("visits"), F.lit(0)).cast("long").alias("visits"))
        .orderBy(F.desc("visits"), F.asc("name"))
        .limit(int(k))
    )
    w = Window.orderBy(F.desc("visits"), F.asc("name"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "name", "visits")


def unvisited(items: DataFrame, counts: DataFrame, names: DataFrame) -> DataFrame:
    """Items with no visit, with their branch counts."""
    never = items.join(counts.select("name"), "name", "left_anti")
    return never.join(names, "name", "left").select("item_id", "name", "n_branches")


def als(seed: int = 0, implicit: bool = False, alpha: float = 1.0) -> ALS:
    return ALS(
        rank=ALS_RANK,
        maxIter=ALS_ITERATIONS,
        regParam=ALS_REG,
        numUserBlocks=ALS_BLOCKS,
        numItemBlocks=ALS_BLOCKS,
        implicitPrefs=implicit,
        alpha=alpha,
        seed=seed,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        coldStartStrategy="drop",
    )


def train(ratings: DataFrame, seed: int = 0) -> ALSModel:
    """Explicit-feedback ALS on the rating table."""
    return als(seed).fit(ratings)


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Model score for each (user_id, item_id) pair; pairs without factors are dropped."""
    return model.transform(pairs).withColumn("prediction", F.col("prediction").cast("double"))


def training_mse(predictions: DataFrame) -> DataFrame:
    """Mean squared error of predictions against the ratings they were trained on."""
    err = F.col("rating") - F.col("prediction")
    return predictions.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"))


def item_factors(model: ALSModel, predictions: DataFrame) -> DataFrame:
    """Each item's learned factor with the shared user's predicted score."""
    factors = model.itemFactors.select(F.col("id").cast("int").alias("item_id"), "features")
    return factors.join(predictions.select("item_id", "prediction"), "item_id", "inner")


def recommend(model: ALSModel, users: DataFrame, n: int) -> DataFrame:
    """Top-n items by score for each known user in ``users`` (visited items are not excluded)."""
    recs = model.recommendForUserSubset(users.select("user_id").distinct(), int(n))
    return recs.select("user_id", F.posexplode("recommendations").alias("pos", "rec")).select(
        F.col("user_id").cast("int").alias("user_id"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.item_id").cast("int").alias("item_id"),
        F.col("rec.rating").cast("double").alias("score"),
    )


def known_users(model: ALSModel) -> DataFrame:
    return model.userFactors.select(F.col("id").cast("int").alias("user_id"))


def save_model(model: ALSModel, items: DataFrame, path: str, overwrite: bool = False) -> None:
    """Save the model and its item dictionary together under ``path``."""
    spark = items.sparkSession
    if not overwrite and path_exists(spark, path):
        raise StageExistsError(f"a saved model already exists at {path} (pass overwrite=True to replace it)")
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(f"{path}/model")
    items.write.mode("overwrite" if overwrite else "errorifexists").parquet(f"{path}/items")


def load_model(spark, path: str):
    """Load a saved model and the dictionary saved with it."""
    return ALSModel.load(f"{path}/model"), spark.read.parquet(f"{path}/items")
