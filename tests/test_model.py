"""ALS on the single shared user: predictions follow the counts; saved models score identically."""

import pytest

from placecast.operators import ratings
from placecast.sources.stages import StageExistsError


@pytest.fixture(scope="module")
def counts_model(spark):
    counts = [40, 12, 12, 3, 1, 0, 0]
    rows = spark.createDataFrame([(0, i, float(c)) for i, c in enumerate(counts)], "user_id int, item_id int, rating double")
    return counts, rows, ratings.train(rows, seed=1)


def test_predictions_follow_counts(counts_model):
    counts, rows, model = counts_model
    pred = {r.item_id: r.prediction for r in ratings.predict(model, rows).collect()}
    for i, c in enumerate(counts):
        assert abs(pred[i] - c) <= 0.01 * c + 0.01
    mse = ratings.training_mse(ratings.predict(model, rows)).first()
    assert mse.n == len(counts) and mse.mse < 1e-3


def test_recommendations_rank_by_score(spark, counts_model):
    _counts, _rows, model = counts_model
    recs = ratings.recommend(model, spark.createDataFrame([(0,), (5,)], "user_id int"), 3).collect()
    assert [r.item_id for r in sorted(recs, key=lambda r: r.rank)][0] == 0
    assert {r.user_id for r in recs} == {0}  # unknown users get nothing


def test_save_and_reload_scores_identically(spark, counts_model, scratch):
    _counts, rows, model = counts_model
    items = spark.createDataFrame([(i, f"n{i}") for i in range(7)], "item_id int, name string")
    path = f"{scratch}/model"
    ratings.save_model(model, items, path)
    with pytest.raises(StageExistsError):
        ratings.save_model(model, items, path)
    loaded, loaded_items = ratings.load_model(spark, path)
    before = {r.item_id: r.prediction for r in ratings.predict(model, rows).collect()}
    after = {r.item_id: r.prediction for r in ratings.predict(loaded, rows).collect()}
    assert before == after
    assert loaded_items.count() == 7
