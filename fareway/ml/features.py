"""Training sets for the duration and tariff models.

Features are kept as ``array<double>`` in results, and turned into MLlib
vectors (``array_to_vector``) only when a model is fitted, so the training
sets stay plain, inspectable tables.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions.calendar import utc_day_of_week, utc_hour

DURATION_FEATURES = ["trip_distance", "passenger_count", "pickup_hour", "day_of_week"]
RATE_FEATURES = [
    "trip_distance",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
]


def feature_array(cols: list[str]):
    """The listed columns as one ``array<double>``, in order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def duration_features(trips: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``features`` = [distance, passengers, UTC pickup hour, weekday], ``label`` = seconds.

    Hour and weekday are plain numbers, not categories. Input rows must be
    complete (cleaned); a null feature is an error at fit time, not a
    dropped row.
    """
    with_time = trips.select(
        *(keep or []),
        "trip_distance",
        "passenger_count",
        utc_hour("pickup_datetime").alias("pickup_hour"),
        utc_day_of_week("pickup_datetime").alias("day_of_week"),
        "trip_time_in_secs",
    )
    return with_time.select(
        *(keep or []),
        feature_array(DURATION_FEATURES).alias("features"),
        F.col("trip_time_in_secs").alias("label"),
    )


def rate_label_index(trips: DataFrame, col: str = "rate_code") -> DataFrame:
    """Class label per code: most frequent first, ties by the code's text.

    The window runs over the per-code counts (one row per distinct code), not
    over trips.
    """
    counts = trips.groupBy(col).agg(F.count(F.lit(1)).alias("trips"))
    order = Window.orderBy(F.col("trips").desc(), F.col(col).cast("string").asc())
    return counts.select(col, "trips", (F.row_number().over(order) - 1).cast("double").alias("label"))


def rate_features(trips: DataFrame, index: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    """``features`` = distance, passengers and both end points; ``label`` = indexed code.

    The index has a row per tariff of cleaned trips, so at most six; it is
    computed once and enters the plan as constants. Trips whose code it lacks
    drop out.
    """
    index = index if index is not None else rate_label_index(trips)
    labels = {r["rate_code"]: r["label"] for r in index.select("rate_code", "label").collect()}
    label = F.lit(None).cast("double")
    if labels:
        label = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])[F.col("rate_code")]
    rows = trips.select(*(keep or []), feature_array(RATE_FEATURES).alias("features"), label.alias("label"))
    return rows.where(F.col("label").isNotNull())


def as_vectors(df: DataFrame, col: str = "features") -> DataFrame:
    """``col`` converted from ``array<double>`` to an MLlib dense vector."""
    return df.withColumn(col, array_to_vector(F.col(col)))
