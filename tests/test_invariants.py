"""Laws the cleaning results must satisfy on the real tables."""

import os

import pytest

from fareway import analyses
from fareway.operators.cleaning import clean
from fareway.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_funnel_laws(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    steps = sorted(analyses.cleaning_funnel(spark, d).collect(), key=lambda r: r.step)
    assert [r.rule for r in steps] == ["input", "incomplete", "not_positive", "rate_out_of_range", "outside_box"]
    for prev, cur in zip(steps, steps[1:]):
        assert cur.removed == prev.remaining - cur.remaining >= 0
    assert sum(r.removed for r in steps) == steps[0].remaining - steps[-1].remaining
    assert steps[0].remaining == tables.trips(spark, d).count()
    assert steps[-1].remaining == analyses.clean_trips(spark, d).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaning_is_idempotent(spark, data_root, scale):
    once = analyses.clean_trips(spark, os.path.join(data_root, scale))
    assert clean(once).count() == once.count()


def test_counts_agree_with_their_queries(spark, sf01):
    c = analyses.trip_counts(spark, sf01).first()
    assert c.rush_hour_rows == analyses.rush_hour_trips(spark, sf01).count()
    assert c.zero_rows == analyses.zero_trip_count(spark, sf01).first().zero_trips
    assert c.clean_rows == analyses.clean_trips(spark, sf01).count()
    dup = analyses.duplicate_trip_rows(spark, sf01).collect()
    assert c.rows - c.distinct_rows == sum(r.copies - 1 for r in dup)
