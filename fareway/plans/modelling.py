"""Model training plans over cleaned trips.

Every plan cleans the trips, assigns each cleaned trip a side with the
repeatable hash split (seed 42, 80/20), and builds its features from the
same sided rows, so the duration and tariff tasks and ``train_test_split``
agree on which trip is held out.
"""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.calendar import utc_day_of_week, utc_hour
from fareway.functions.predicates import all_positive, in_box, in_range
from fareway.ml import models
from fareway.ml.binned_forest import bootstrap_totals, grow
from fareway.ml.features import (
    DURATION_FEATURES, RATE_FEATURES, duration_features, feature_array, rate_features, rate_label_index,
)
from fareway.ml.least_squares import coefficients_frame, least_squares
from fareway.ml.metrics import classification_metrics, regression_metrics
from fareway.ml.split import assign_side, side_counts
from fareway.ml.tuning import cross_validate, with_fold
from fareway.operators.cleaning import clean, funnel, trip_rules
from fareway.schema import TRIP_COLUMNS

log = logging.getLogger(__name__)

SPLIT_SEED = 42
SPLIT_WEIGHTS = (0.8, 0.2)


def sided_trips(trips: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Cleaned trips with ``side`` ('train' or 'test')."""
    return assign_side(clean(trips), SPLIT_WEIGHTS, seed, key=TRIP_COLUMNS)


def train_test_split(trips: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Cleaned trips with their side; logs the size of each side."""
    sided = sided_trips(trips, seed)
    counts = side_counts(sided)
    log.info("split: %(train)d training rows, %(test)d hold-out rows", counts)
    return sided


def duration_rows(sided: DataFrame) -> DataFrame:
    """Rows of the duration task with their side."""
    return duration_features(sided, keep=["side"])


def rate_rows(sided: DataFrame) -> DataFrame:
    """Rows of the tariff task with their side."""
    return rate_features(sided, rate_label_index(sided), keep=["side"])


def single_model(spark: SparkSession, trips: DataFrame, task: str, name: str) -> DataFrame:
    """One row: split sizes and the hold-out metrics of one model."""
    sided = sided_trips(trips)
    if task == "regression":
        rows, partitions = duration_rows(sided), models.training_partitions(trips)
    else:  # the label index is small and has counted the clean trips already
        index = rate_label_index(sided)
        index = spark.createDataFrame(index.collect(), index.schema)
        rows, partitions = rate_features(sided, index, keep=["side"]), models.training_partitions(sided, index)
    estimators = models.regressors() if task == "regression" else models.classifiers()
    result = models.compare(spark, task, {name: estimators[name]}, rows, partitions)
    error = result.first()["error"]
    if error:
        raise RuntimeError(error)
    return result.select("train_rows", "test_rows", *metric_names(task))


def metric_names(task: str) -> list[str]:
    return models.REGRESSION_METRICS if task == "regression" else models.CLASSIFICATION_METRICS


def score_holdout(trips: DataFrame) -> DataFrame:
    """Hold-out duration rows with the linear model's prediction."""
    rows = duration_rows(sided_trips(trips))
    train, test = (rows.where(F.col("side") == side).drop("side") for side in ("train", "test"))
    train = models.laid_out(train, models.training_partitions(trips))
    return models.score(models.fit(models.regressors()["linear"](), train), test)


def compare_regressors(spark: SparkSession, trips: DataFrame) -> DataFrame:
    rows = duration_rows(sided_trips(trips))
    return models.compare(spark, "regression", models.regressors(), rows, models.training_partitions(trips)).drop("train_rows", "test_rows")


def compare_classifiers(spark: SparkSession, trips: DataFrame) -> DataFrame:
    rows = rate_rows(sided_trips(trips))
    return models.compare(spark, "classification", models.classifiers(), rows, models.training_partitions(trips)).drop("train_rows", "test_rows")


# Trees and depth of the forests to choose from; of equally good ones, the first is taken.
FOREST_SIZES = [(20, 5), (20, 10), (50, 5), (50, 10)]


def duration_forest_tuning(
    spark: SparkSession, trips: DataFrame, model_path: str, sizes: list[tuple[int, int]] = FOREST_SIZES, folds: int = 3
) -> DataFrame:
    """Chooses the duration forest's size by cross-validation and saves the chosen forest.

    Only training rows take part in the choice. The best size is fitted again
    on all of them and saved at ``model_path``, a new folder; the saved model
    is loaded to score the hold-out rows. One row per size: trees, max_depth,
    cv_rmse, chosen, and the hold-out rmse, r2 and mean absolute error of the
    chosen one.
    """
    partitions = models.training_partitions(trips)
    rows = with_fold(duration_rows(sided_trips(trips)), folds)
    rows = models.laid_out(rows, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = (rows.where(F.col("side") == side).drop("side") for side in ("train", "test"))
    forests = [models.forest_regressor(trees, depth) for trees, depth in sizes]
    totals = bootstrap_totals(train, max(trees for trees, _ in sizes), folds, partitions, models.SEED)
    totals = totals.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        errors = cross_validate(lambda fold: grow(forests, totals.where(F.col("left_out") == fold)), train, folds)
        best = errors.index(min(errors))
        grow([forests[best]], totals.where("left_out = -1"))[0].save(model_path)
        scored = models.score(RandomForestRegressionModel.load(model_path), test.drop("fold"))
        quality = regression_metrics(scored).crossJoin(scored.agg(F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae")))
        held_out = quality.first()
    finally:
        totals.unpersist()
        rows.unpersist()
    scores = (held_out["rmse"], held_out["r2"], held_out["mae"])
    table = [(*size, errors[i], i == best, *(scores if i == best else (None,) * 3)) for i, size in enumerate(sizes)]
    schema = "trees int, max_depth int, cv_rmse double, chosen boolean, holdout_rmse double, holdout_r2 double, holdout_mae double"
    return spark.createDataFrame(table, schema)


def duration_least_squares_fit(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """OLS coefficients of duration over all cleaned trips, no split."""
    rows = clean(trips).select(
        "trip_distance",
        "passenger_count",
        utc_hour("pickup_datetime").alias("pickup_hour"),
        utc_day_of_week("pickup_datetime").alias("day_of_week"),
        "trip_time_in_secs",
    )
    return coefficients_frame(spark, least_squares(rows, DURATION_FEATURES, "trip_time_in_secs"))


def rule_regression_metrics(trips: DataFrame) -> DataFrame:
    """Metrics of the fixed rule ``60 + 240 * distance`` as a duration predictor."""
    rows = clean(trips).select(
        F.col("trip_time_in_secs").alias("label"), (F.lit(60.0) + F.lit(240.0) * F.col("trip_distance")).alias("prediction")
    )
    return regression_metrics(rows)


def rule_classification_metrics(trips: DataFrame) -> DataFrame:
    """Metrics of the fixed rule 'code 2 from 15 miles, else code 1' as a tariff predictor."""
    cleaned = clean(trips)
    index = rate_label_index(cleaned)
    labels = {r["rate_code"]: r["label"] for r in index.select("rate_code", "label").collect()}
    one = labels.get(1)
    two = labels.get(2, one)
    labelled = rate_features(cleaned, index, keep=["trip_distance"])
    pred = F.when(F.col("trip_distance") >= 15, F.lit(two)).otherwise(F.lit(one)).cast("double")
    return classification_metrics(labelled.select("label", pred.alias("prediction")))


def tariff_repair(spark: SparkSession, trips: DataFrame, model_path: str) -> DataFrame:
    """All trips with the tariff that a tree trained on clean trips expects, and their code repaired with it.

    The tree learns from the training rows and is saved at ``model_path``, a
    new folder; the saved tree judges every trip with a distance, passengers
    and both end points in the city. ``side`` tells a clean trip's part in the
    training, ``repaired_rate_code`` is the trip's own code where it is a
    known one. Logs the share of hold-out trips whose code the tree finds.
    """
    sided = sided_trips(trips)
    index = rate_label_index(sided)
    codes = [r.rate_code for r in index.orderBy("label").collect()]
    rows = rate_features(sided, index, keep=["side"])
    train = models.laid_out(rows.where("side = 'train'").drop("side"), models.training_partitions(trips))
    models.fit(models.classifiers()["tree"](), train).save(model_path)
    tree = DecisionTreeClassificationModel.load(model_path)
    found = models.score(tree, rows.where("side = 'test'")).agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0]
    log.info("tariff repair: %.4f of hold-out trips have the expected tariff", found or 0.0)

    positive = all_positive(["trip_distance", "passenger_count"]) & ~F.isnan("trip_distance")
    judged = F.coalesce(positive & in_box(), F.lit(False))
    is_clean = reduce(and_, [F.coalesce(rule, F.lit(False)) for _, rule in trip_rules()])
    every = assign_side(trips, SPLIT_WEIGHTS, SPLIT_SEED, key=TRIP_COLUMNS).withColumn("side", F.when(is_clean, F.col("side")))
    usable = F.transform(feature_array(RATE_FEATURES), lambda x: F.coalesce(x, F.lit(0.0)))
    scored = models.score(tree, every.withColumn("features", usable))
    predicted = F.when(judged, F.get(F.lit(codes).cast("array<int>"), F.col("prediction").cast("int")))
    return scored.select(
        *TRIP_COLUMNS,
        "side",
        predicted.alias("predicted_rate_code"),
        F.when(in_range(), F.col("rate_code")).otherwise(predicted).alias("repaired_rate_code"),
    )


def model_job(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """Cleans, splits, fits three regressors and three classifiers; long-format scores.

    Logs the cleaning funnel and the split sizes of each task. Returns
    ``task, model, metric, value, error`` with one row per model and metric.
    """
    for r in funnel(trips).collect():
        log.info("cleaning step %d %s: removed %d, remaining %d", r.step, r.rule, r.removed, r.remaining)
    sided, partitions = sided_trips(trips), models.training_partitions(trips)
    out = None
    for task, estimators, rows in (
        ("regression", models.regressors(), duration_rows(sided)),
        ("classification", models.classifiers(), rate_rows(sided)),
    ):
        wide = models.compare(spark, task, estimators, rows, partitions)
        sizes = wide.first()
        log.info("%s: %d training rows, %d hold-out rows", task, sizes["train_rows"], sizes["test_rows"])
        values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metric_names(task)])
        long = wide.select(F.lit(task).alias("task"), "model", F.inline(values), "error")
        out = long if out is None else out.unionByName(long)
    return out
