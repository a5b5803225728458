"""Bringing catalog, visits and model up to date with a newer map extract.

A full build is the first version of a work folder; every update adds one that is numbered:

    preprocess/, model/                           the first version
    maps/<n>/catalog, visits, training, model     version n; the dictionary of its model is written last

Readers take the newest finished version, so model and dictionary change together.  A version that
stopped half-way is written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_MIN
from ..operators import fixes, spatial, visits
from ..sources.stages import cut_lineage, finished_parts, is_complete, materialize, path_exists
from .inputs import Inputs
from .matching import preprocess
from .training import training_job

_PLACE = ["poi_id", "name", "latitude", "longitude"]
#: Fixes that reach further than this (in degrees) are matched again whenever the map has changed.
FAR = 0.05


def first_version(inp: Inputs, workdir: str, seed: int = 0) -> None:
    """Build everything from ``inp``, unless the work folder already holds a finished build."""
    if not is_complete(inp.spark, f"{workdir}/model/items"):
        found = preprocess(inp, f"{workdir}/preprocess")
        catalog = inp.spark.read.parquet(f"{workdir}/preprocess/catalog")
        model = f"{workdir}/model"
        training_job(inp.spark, catalog, found, model, f"{workdir}/training", seed, overwrite=path_exists(inp.spark, model))


def versions(spark: SparkSession, workdir: str) -> list[str]:
    """Folders with catalog and visits of all finished versions, oldest first."""
    return [f"{workdir}/preprocess", *[f"{workdir}/maps/{n}" for n in finished_parts(spark, f"{workdir}/maps", last="model/items")]]


def affected_fixes(points: DataFrame, changed: DataFrame) -> DataFrame:
    """Ids of the fixes whose visits a changed place can alter.

    A visit lies within the fix's accuracy.  If no changed place does, the fix keeps its
    visits: a nearer new place would be out of reach, and so would be what follows a removed one.
    """
    reach = F.degrees((F.col("accuracy") + visits.GATE_SLACK_M) / EARTH_RADIUS_MIN)
    # A degree of longitude is shortest at the edge that is nearest to a pole.
    wide = reach / F.cos(F.radians(F.least(F.abs("fix_lat") + reach, F.lit(89.9))))
    able = points.where(reach > 0).select("fix_id", "fix_lat", "fix_lon", (F.sqrt(reach * reach + wide * wide) * 1.001).alias("reach"))
    edge = (F.col("reach") > FAR) | (F.abs("fix_lat") > 89) | (F.abs("fix_lon") + F.col("reach") >= 180)
    index = spatial.index_points(changed.select("poi_id", "latitude", "longitude").distinct(), "poi_id", "latitude", "longitude")
    near = spatial.within(able.where(~edge), index, "fix_lat", "fix_lon", "reach")
    return near.select("fix_id").union(able.where(edge).select("fix_id")).distinct()


def update_map(inp: Inputs, workdir: str, seed: int = 0) -> DataFrame:
    """Add a version for the map of ``inp`` to the build in ``workdir``, matching only fixes near changed places again.

    Without a change of the catalog nothing is written.  Returns name, visits_before and visits_after for the last two
    versions: 0 for a name without visits, null if that version's map lacks it.
    """
    spark = inp.spark
    current = versions(spark, workdir)[-1]
    old = spark.read.parquet(f"{current}/catalog")
    new = cut_lineage(inp.catalog, "catalog")
    changed = cut_lineage(old.select(_PLACE).exceptAll(new.select(_PLACE)).union(new.select(_PLACE).exceptAll(old.select(_PLACE))), "changed")
    if not changed.isEmpty():
        folder = f"{workdir}/maps/{len(versions(spark, workdir))}"
        points = fixes.flat_points(spark.read.parquet(f"{workdir}/preprocess/fixes"))
        again = cut_lineage(affected_fixes(points, changed), "affected")
        catalog = materialize(new, f"{folder}/catalog", reuse=False)
        kept = spark.read.parquet(f"{current}/visits").join(again, "fix_id", "left_anti")
        found = visits.detect(points.join(again, "fix_id", "left_semi"), catalog)
        seen = materialize(kept.select(visits.VISIT_COLUMNS).union(found.select(visits.VISIT_COLUMNS)), f"{folder}/visits", reuse=False)
        training_job(spark, catalog, seen, f"{folder}/model", f"{folder}/training", seed, overwrite=True, reuse=False)
    return compare_versions(spark, *versions(spark, workdir)[-2:])


def compare_versions(spark: SparkSession, before: str, after: str | None = None) -> DataFrame:
    """Visits per place name in two versions; a single version is compared with itself."""

    def counts(folder: str, out: str) -> DataFrame:
        names = spark.read.parquet(f"{folder}/catalog").select("name").distinct()
        visited = visits.counts_by_name(spark.read.parquet(f"{folder}/visits"))
        return names.join(visited, "name", "left").select("name", F.coalesce("visits", F.lit(0)).cast("long").alias(out))

    return counts(before, "visits_before").join(counts(after or before, "visits_after"), "name", "full")
