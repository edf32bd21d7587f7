"""Duration regressors and tariff classifiers, fitted and scored on a split.

Estimators are MLlib's distributed implementations with the parameters
spelled out and a fixed seed. ``compare`` fits each estimator on the same
training rows, two at a time, scores the same hold-out rows, and isolates
failures: a model that raises gets its message in ``error`` and the others
still report. Metrics are computed before the cached inputs are released.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.ml.features import as_vectors
from fareway.ml.metrics import classification_metrics, regression_metrics
from fareway.ml.split import side_counts

SEED = 42

REGRESSION_METRICS = ["rmse", "r2"]
CLASSIFICATION_METRICS = ["accuracy", "weighted_f1", "weighted_precision", "weighted_recall"]


def forest_regressor(trees: int = 20, depth: int = 5, seed: int = SEED) -> RandomForestRegressor:
    """A forest on bootstrap samples whose splits choose among a third of the features."""
    return RandomForestRegressor(
        numTrees=trees, maxDepth=depth, maxBins=32, featureSubsetStrategy="onethird", bootstrap=True, seed=seed
    )


def regressors(seed: int = SEED) -> dict[str, Callable[[], object]]:
    """Linear (OLS), tree (depth 5, 32 bins, variance) and forest (20 trees)."""
    return {
        "linear": lambda: LinearRegression(regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="auto"),
        "tree": lambda: DecisionTreeRegressor(maxDepth=5, maxBins=32, impurity="variance", seed=seed),
        "forest": lambda: forest_regressor(seed=seed),
    }


def classifiers(seed: int = SEED) -> dict[str, Callable[[], object]]:
    """Logistic (multinomial above two classes), tree and forest (Gini, depth 5)."""
    return {
        "logistic": lambda: LogisticRegression(maxIter=100, regParam=0.0, elasticNetParam=0.0, family="auto"),
        "tree": lambda: DecisionTreeClassifier(maxDepth=5, maxBins=32, impurity="gini", seed=seed),
        "forest": lambda: RandomForestClassifier(
            numTrees=20, maxDepth=5, maxBins=32, impurity="gini", featureSubsetStrategy="sqrt", bootstrap=True, seed=seed
        ),
    }


# Training rows are laid out in at least so many partitions of at most about so many rows.
TRAINING_PARTITIONS = 32
ROWS_PER_PARTITION = 1_000_000

# A fit waits for its slowest task after every pass over the rows; tasks of another fit fill the
# gap. Every fit keeps its own copy of the training rows, so more at once would need more memory.
FITS_AT_ONCE = 2


def training_partitions(trips: DataFrame, index: DataFrame | None = None) -> int:
    """Partitions for training sets made from ``trips``; follows from their number alone.

    Counting a Parquet table reads its footers, not its rows. A label ``index``
    of the trips, if given, tells their number without a count.
    """
    number = trips.count() if index is None else sum(r.trips for r in index.collect())
    return max(TRAINING_PARTITIONS, -(-number // ROWS_PER_PARTITION))


def laid_out(df: DataFrame, partitions: int) -> DataFrame:
    """The rows in a layout that depends on their values alone.

    Forests draw their samples per partition, so the same rows laid out
    differently give different trees. Here a row's partition comes from its
    hash, and rows are sorted within partitions: the same rows, seed and
    ``partitions`` give the same model on any cluster.
    """
    row = F.xxhash64(*df.columns)
    return df.repartition(partitions, row).sortWithinPartitions(row, *df.columns)


def fit(estimator, train: DataFrame):
    """Fits an MLlib estimator on ``features`` (array or vector) and ``label``."""
    return estimator.fit(as_vectors(train).withColumn("label", F.col("label").cast("double")))


def score(model, rows: DataFrame) -> DataFrame:
    """``rows`` with ``prediction`` added; ``features`` stays an array."""
    vec = rows.withColumn("_features_vec", F.col("features"))
    vec = as_vectors(vec, "_features_vec")
    model.setFeaturesCol("_features_vec")
    try:
        out = model.transform(vec)
    finally:
        model.setFeaturesCol("features")
    keep = [c for c in rows.columns] + ["prediction"]
    return out.select(*keep)


def _metrics_row(task: str, pred: DataFrame) -> dict:
    if task == "regression":
        row = regression_metrics(pred).first()
        return {m: row[m] for m in REGRESSION_METRICS}
    row = classification_metrics(pred).first()
    return {m: row[m] for m in CLASSIFICATION_METRICS}


def evaluate(task: str, estimator, train: DataFrame, test: DataFrame) -> dict:
    """Fits on ``train`` and returns the hold-out metrics as a dict."""
    model = fit(estimator, train)
    return _metrics_row(task, score(model, test))


def compare(
    spark: SparkSession, task: str, estimators: dict[str, Callable[[], object]], sided: DataFrame,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """One row per model: its hold-out metrics, or null metrics and ``error``.

    ``sided`` holds ``features``, ``label`` and ``side``. It is laid out and
    cached once; the fits, the scores and the split sizes all come from there.
    The columns are model, the metrics, error, train_rows and test_rows.
    """
    names = REGRESSION_METRICS if task == "regression" else CLASSIFICATION_METRICS
    sided = laid_out(sided, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = side_counts(sided)
        train, test = (sided.where(F.col("side") == side).drop("side") for side in ("train", "test"))

        def scores(model_name: str) -> tuple:
            try:
                metrics = evaluate(task, estimators[model_name](), train, test)
                values, error = [None if metrics[m] is None else float(metrics[m]) for m in names], None
            except Exception as exc:
                values, error = [None] * len(names), f"{type(exc).__name__}: {exc}"
            return (model_name, *values, error, sizes["train"], sizes["test"])

        with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
            rows = list(pool.map(scores, estimators))
    finally:
        sided.unpersist()
    schema = "model string, " + ", ".join(f"{m} double" for m in names) + ", error string, train_rows long, test_rows long"
    return spark.createDataFrame(rows, schema)
