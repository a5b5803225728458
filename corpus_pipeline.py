"""From raw documents to training batches.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is stored
before the next stage reads it.  All stages but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placecast.llm import contamination, near_duplicates, packing, quality, repeated_text
from placecast.llm.common import read
from placecast.sources.stages import is_complete, materialize, new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality ranking rejects."""
    labels = read(spark, base_dir, "labels").where(~quality.held_out())
    model = quality.learn_ranking(docs, labels)
    scored = quality.with_quality(docs, "text", model, "_quality")
    return scored.where(scored["_quality"] >= quality.THRESHOLD).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that occur more than once."""
    return repeated_text.drop_repeats(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return contamination.drop_contaminated(docs, read(spark, base_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Assign the remaining documents to training batches."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Apply all stages to the documents; returns the training batches.

    Each stage's table is kept in ``workdir`` under the stage's name, and a run after a stop goes on from there.
    Batches refer to the texts in ``benchmark-decontamination``, the cleaned documents.
    """
    workdir = workdir or new_run_dir(spark, "corpus")
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = f"{workdir}/{name.replace(' ', '-')}"
        docs = spark.read.parquet(path) if is_complete(spark, path) else materialize(stage(spark, docs, base_dir), path)
    return docs
