"""Ordinary least squares from one aggregate pass.

The fit needs only the feature means and the population covariances of
features with features and with the label: (k + 1)(k + 2) / 2 numbers for
k features, computed by Spark's mergeable covariance aggregates in a single
pass. The k x k system is then solved on the driver; its size depends on
the number of features, never on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def least_squares(df: DataFrame, features: Sequence[str], label: str) -> dict[str, float]:
    """Intercept and coefficients minimising the sum of squared residuals."""
    names = list(features)
    k = len(names)
    aggs = [F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(names)]
    aggs.append(F.avg(F.col(label).cast("double")).alias("my"))
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.covar_pop(F.col(names[i]).cast("double"), F.col(names[j]).cast("double")).alias(f"c{i}_{j}"))
        aggs.append(F.covar_pop(F.col(names[i]).cast("double"), F.col(label).cast("double")).alias(f"cy{i}"))
    row = df.agg(*aggs).first()
    sxx = np.empty((k, k))
    for i in range(k):
        for j in range(i, k):
            sxx[i, j] = sxx[j, i] = row[f"c{i}_{j}"]
    sxy = np.array([row[f"cy{i}"] for i in range(k)])
    # Same as solve() for a regular system; the minimum-norm fit when a feature is constant.
    coef = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    means = np.array([row[f"m{i}"] for i in range(k)])
    out = {"intercept": float(row["my"] - means @ coef)}
    out.update({n: float(c) for n, c in zip(names, coef)})
    return out


def coefficients_frame(spark: SparkSession, fit: dict[str, float]) -> DataFrame:
    """The fit as rows of ``term, coefficient``."""
    return spark.createDataFrame(list(fit.items()), "term string, coefficient double")


def predicted(fit: dict[str, float], features: Sequence[str]) -> Column:
    """The fit's prediction from the feature columns."""
    out = F.lit(fit["intercept"])
    for name in features:
        out = out + F.lit(fit[name]) * F.col(name)
    return out
