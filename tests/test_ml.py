"""Features, split, metrics and models on the sf0.01 tables."""

import math
import threading

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from fareway import analyses
from fareway.ml import models
from fareway.operators.cleaning import clean
from fareway.plans import modelling
from fareway.sources import tables


@pytest.fixture(scope="module")
def trips(spark, sf01):
    return tables.trips(spark, sf01)


def test_features_cover_clean_rows(spark, sf01, trips):
    n = clean(trips).count()
    d = analyses.duration_features(spark, sf01)
    r = analyses.rate_features(spark, sf01)
    assert d.count() == n == r.count()
    assert d.schema["features"].dataType.simpleString() == "array<double>"
    assert {len(x.features) for x in d.limit(50).collect()} == {4}
    assert {len(x.features) for x in r.limit(50).collect()} == {6}


def test_label_index_is_frequency_order(spark, sf01):
    idx = analyses.rate_label_index(spark, sf01).orderBy("label").collect()
    counts = [r.trips for r in idx]
    assert counts == sorted(counts, reverse=True)
    assert [r.label for r in idx] == [float(i) for i in range(len(idx))]


def test_split_is_complete_disjoint_and_layout_free(spark, sf01, trips):
    sided = analyses.train_test_split(spark, sf01)
    n = sided.count()
    assert n == clean(trips).count()
    test = sided.where("side = 'test'").count()
    assert abs(test / n - 0.2) <= 3 * math.sqrt(0.16 / n)
    again = modelling.train_test_split(trips.repartition(7))
    key = lambda d: sorted(map(str, d.collect()))
    assert key(sided) == key(again)


def test_rule_metrics_equal_mllib(spark, sf01, trips):
    cleaned = clean(trips)
    pred = cleaned.select(F.col("trip_time_in_secs").cast("double").alias("label"), (60 + 240 * F.col("trip_distance")).alias("prediction"))
    ours = analyses.regression_metrics(spark, sf01).first()
    assert ours.rmse == pytest.approx(RegressionEvaluator(metricName="rmse").evaluate(pred), rel=1e-9)
    assert ours.r2 == pytest.approx(RegressionEvaluator(metricName="r2").evaluate(pred), rel=1e-9)
    c = analyses.classification_metrics(spark, sf01).first()
    assert c.weighted_recall == pytest.approx(c.accuracy, abs=1e-12)


def test_classification_metrics_equal_mllib(spark):
    rows = [(float(i % 3), float((i * 7) % 4 % 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    from fareway.ml.metrics import classification_metrics

    ours = classification_metrics(df).first()
    for ours_name, mllib_name in [("accuracy", "accuracy"), ("weighted_f1", "f1"), ("weighted_precision", "weightedPrecision"), ("weighted_recall", "weightedRecall")]:
        want = MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(df)
        assert ours[ours_name] == pytest.approx(want, rel=1e-9)


def test_least_squares_matches_numpy(spark, sf01):
    fit = {r.term: r.coefficient for r in analyses.duration_least_squares_fit(spark, sf01).collect()}
    rows = analyses.duration_features(spark, sf01).collect()
    x = np.array([[1.0, *r.features] for r in rows])
    y = np.array([float(r.label) for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    names = ["intercept", "trip_distance", "passenger_count", "pickup_hour", "day_of_week"]
    for name, c in zip(names, coef):
        assert fit[name] == pytest.approx(c, rel=1e-6, abs=1e-6)


def test_regressors_beat_mean(spark, sf01):
    out = analyses.compare_regressors(spark, sf01).collect()
    assert [r.model for r in out] == ["linear", "tree", "forest"]
    for r in out:
        assert r.error is None and r.r2 >= 0.25


def test_classifiers_beat_majority(spark, sf01, trips):
    test = modelling.rate_rows(modelling.sided_trips(trips)).where("side = 'test'")
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    out = analyses.compare_classifiers(spark, sf01).collect()
    for r in out:
        assert r.error is None
        assert r.accuracy >= majority
        assert r.weighted_recall == pytest.approx(r.accuracy, abs=1e-9)


def test_failing_model_is_isolated(spark, trips):
    rows = modelling.duration_rows(modelling.sided_trips(trips))

    class Broken:
        def fit(self, df):
            raise ValueError("made-up failure for the test " * 200)

    estimators = {"linear": models.regressors()["linear"], "broken": lambda: Broken()}
    out = {r.model: r for r in models.compare(spark, "regression", estimators, rows).collect()}
    assert len(out["broken"].error) > 5_000 and out["broken"].rmse is None
    assert out["linear"].error is None and out["linear"].r2 >= 0.25


def test_models_are_fitted_side_by_side(spark, trips):
    """Each fit waits for the other one to start, so one after the other would never do."""
    rows = modelling.duration_rows(modelling.sided_trips(trips))
    both_started = threading.Barrier(2, timeout=60)

    class Waiting:
        def fit(self, df):
            both_started.wait()
            return models.regressors()["linear"]().fit(df)

    first, second = models.compare(spark, "regression", {"first": Waiting, "second": Waiting}, rows).collect()
    assert (first.model, second.model) == ("first", "second")
    assert first.error is None and second.error is None and first.rmse == second.rmse


def test_score_holdout_rows(spark, sf01, trips):
    scored = analyses.score_holdout(spark, sf01)
    sided = modelling.train_test_split(trips)
    assert scored.count() == sided.where("side = 'test'").count()
    from fareway.ml.metrics import regression_metrics

    assert regression_metrics(scored).first().r2 >= 0.25


def test_model_job_long_format(spark, sf01):
    rows = analyses.model_job(spark, sf01).collect()
    assert len(rows) == 18
    assert {(r.task, r.model) for r in rows} == {("regression", m) for m in ("linear", "tree", "forest")} | {("classification", m) for m in ("logistic", "tree", "forest")}
    assert all(r.error is None and r.value is not None for r in rows)


def test_forests_do_not_depend_on_the_input_layout(spark, trips):
    rows = modelling.duration_rows(modelling.sided_trips(trips)).where("hash(features) % 4 = 0").cache()
    forest = {"forest": models.regressors()["forest"]}
    scores = {models.compare(spark, "regression", forest, rows.repartition(n)).first().rmse for n in (1, 3, 7)}
    assert len(scores) == 1


def test_single_model_reports_its_split(spark, trips):
    got = modelling.single_model(spark, trips, "classification", "tree").first()
    sizes = {r.side: r["count"] for r in modelling.train_test_split(trips).groupBy("side").count().collect()}
    assert (got.train_rows, got.test_rows) == (sizes["train"], sizes["test"])
    assert got.accuracy == pytest.approx(got.weighted_recall, abs=1e-9) and got.accuracy > 0.5


def test_tariff_model_scans_the_trips_twice(spark, trips):
    """Once for the label index, once to fill the cache that the fit and the scores read."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    watched = trips.mapInArrow(counted, trips.schema)
    modelling.single_model(spark, watched, "classification", "tree").collect()
    assert read.value <= 2 * trips.count()


def test_forest_size_is_chosen_on_training_rows_and_saved(spark, trips, tmp_path):
    path = str(tmp_path / "forest")
    sizes = [(2, 1), (3, 6), (3, 6)]
    rows = modelling.duration_forest_tuning(spark, trips, path, sizes).collect()
    assert [(r.trees, r.max_depth) for r in rows] == sizes
    assert rows[1].cv_rmse == rows[2].cv_rmse < rows[0].cv_rmse  # of equal ones, the first is taken
    assert [r.chosen for r in rows] == [False, True, False]
    assert [r.holdout_rmse is None for r in rows] == [True, False, True]

    from pyspark.ml.regression import RandomForestRegressionModel

    test = modelling.duration_rows(modelling.sided_trips(trips)).where("side = 'test'")
    scored = models.score(RandomForestRegressionModel.load(path), test)
    errors = [(r.prediction - r.label) for r in scored.collect()]
    assert rows[1].holdout_mae == pytest.approx(sum(map(abs, errors)) / len(errors))
    assert rows[1].holdout_rmse == pytest.approx((sum(e * e for e in errors) / len(errors)) ** 0.5)


def test_every_row_is_held_out_once(spark, trips):
    from fareway.ml.tuning import with_fold

    rows = modelling.duration_rows(modelling.sided_trips(trips))
    folds = {r.fold: r["count"] for r in with_fold(rows, 3).groupBy("fold").count().collect()}
    assert set(folds) == {0, 1, 2} and sum(folds.values()) == rows.count()
    assert max(folds.values()) < 1.2 * min(folds.values())


def test_partitions_follow_from_the_number_of_trips(spark, trips, monkeypatch):
    assert models.training_partitions(trips) == 32
    monkeypatch.setattr(models, "ROWS_PER_PARTITION", 100)
    assert models.training_partitions(trips) == -(-trips.count() // 100)
    assert models.training_partitions(trips.repartition(7)) == models.training_partitions(trips)


def test_tariffs_are_repaired_where_a_trip_can_be_judged(spark, duck, sf01, tmp_path):
    from fareway.plans.areas import _PICKUP_IN_BOX

    trips = tables.trips(spark, sf01)
    got = modelling.tariff_repair(spark, trips, str(tmp_path / "tree"))
    rows = got.toPandas()
    assert len(rows) == trips.count()
    duck.execute(f"CREATE OR REPLACE VIEW trips AS SELECT * FROM read_parquet('{sf01}/trips.parquet')")
    judged = duck.execute(f"""SELECT count(*) FROM trips WHERE trip_distance > 0 AND NOT isnan(trip_distance) AND passenger_count > 0
                              AND {_PICKUP_IN_BOX} AND {_PICKUP_IN_BOX.replace("pickup", "dropoff")}""").fetchone()[0]
    assert rows.predicted_rate_code.notna().sum() == judged
    sides = {r.side: r["count"] for r in modelling.train_test_split(trips).groupBy("side").count().collect()}
    assert rows.side.value_counts().to_dict() == sides
    known = rows.rate_code.between(1, 6)
    assert (rows.repaired_rate_code[known] == rows.rate_code[known]).all()
    assert rows.repaired_rate_code[~known].equals(rows.predicted_rate_code[~known])
    test = rows[rows.side == "test"]
    right = test.predicted_rate_code == test.rate_code
    assert right.mean() >= test.rate_code.value_counts(normalize=True).max() - 0.01
    assert right[test.rate_code == 2].mean() >= 0.5
