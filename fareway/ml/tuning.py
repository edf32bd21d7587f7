"""Choosing a model's size by cross-validation.

Every training row belongs to one fold, by its hash, so all candidates are
compared on the same held-out rows on any layout. Their models are scored
side by side, as small jobs leave a cluster idle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.ml.metrics import regression_metrics
from fareway.ml.models import score
from fareway.ml.split import split_bucket

FOLD_SEED = 7


def with_fold(rows: DataFrame, folds: int, seed: int = FOLD_SEED) -> DataFrame:
    """``rows`` with ``fold``, from 0; equal rows share a fold."""
    return rows.withColumn("fold", F.pmod(split_bucket(rows.columns, seed), F.lit(folds)).cast("int"))


def cross_validate(
    fitted: Callable[[int], Sequence[object]], rows: DataFrame, folds: int = 3, parallel: int = 4
) -> list[float]:
    """Per candidate, the mean over the folds of its rmse on the rows held out.

    ``fitted`` gives the candidates' models, fitted without the rows of a fold.
    ``rows`` has ``features``, ``label`` and ``fold``; keep it cached.
    """

    def held_out_rmse(task: tuple[object, int]) -> float:
        model, fold = task
        return regression_metrics(score(model, rows.where(F.col("fold") == fold))).first()["rmse"]

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        errors = [list(pool.map(held_out_rmse, [(model, fold) for model in fitted(fold)])) for fold in range(folds)]
    return [fmean(of_candidate) for of_candidate in zip(*errors)]
