"""A refreshed recommender equals a full build over all fixes; repeated and stopped runs change nothing."""

import datetime
import os

from placecast.operators import ratings
from placecast.plans import refresh
from placecast.sources import tables

from .fixtures import BATCHES, write_inputs

# Made up for the test: an upload at the place of the fixtures' twins.
TWINS = '[{"latitude":"51.7601","longitude":"19.46","timestamp":"2026-03-03 07:59:00.000Z","accuracy":"12","altitude":"1"}]'


def rows(df):
    got = {r.name: (r.item_id, r.visits_before, r.visits_new, r.rating) for r in df.collect()}
    assert all(abs(r.prediction - r.rating) <= 0.01 * r.rating + 0.01 for r in df.collect())
    return got


def test_refresh(spark, tmp_path, scratch):
    base = write_inputs(spark, str(tmp_path))
    first = rows(refresh.refresh_recommender(spark, base, scratch))
    # The one accepted upload lies at the twice listed branch of Chain.
    assert first == {"Chain": (0, 2, 2, 4.0), "East": (1, 0, 0, 0.0), "North": (2, 0, 0, 0.0), "Twin A": (3, 1, 0, 1.0), "Twin B": (4, 1, 0, 1.0)}
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 2
    model = refresh.current_model(spark, scratch)
    assert rows(refresh.refresh_recommender(spark, base, scratch)) == first
    assert refresh.current_model(spark, scratch) == model and spark.read.parquet(f"{scratch}/store_appends").count() == 1

    more = [*BATCHES, (9, 11, datetime.datetime(2026, 3, 4), TWINS), (10, None, datetime.datetime(2026, 3, 5), TWINS)]
    spark.createDataFrame(more, tables.UPLOAD_BATCHES).write.mode("overwrite").parquet(tables.table_path(base, "upload_batches"))
    second = rows(refresh.refresh_recommender(spark, base, scratch))
    assert second == first | {"Twin A": (3, 1, 2, 3.0), "Twin B": (4, 1, 2, 3.0)}
    newer = refresh.current_model(spark, scratch)
    assert newer != model

    # A stop before the dictionary was written: the older model serves until the next run has ended.
    os.remove(f"{newer}/items/_SUCCESS")
    assert refresh.current_model(spark, scratch) == model
    assert rows(refresh.refresh_recommender(spark, base, scratch)) == second
    assert refresh.current_model(spark, scratch) == newer
    assert ratings.load_model(spark, newer)[1].count() == 5
