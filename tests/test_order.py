"""Results whose row order is part of the answer."""

import os

import pytest

from fareway import analyses
from fareway.sources import tables

from helpers import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trips_sorted_by_pickup(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = analyses.trips_sorted_by_pickup(spark, d).collect()
    assert_same_rows(got, tables.trips(spark, d).collect())
    seen_value = False
    last = None
    for r in got:
        if r.pickup_datetime is None:
            assert not seen_value, "null pickups must come first"
            continue
        seen_value = True
        assert last is None or last <= r.pickup_datetime
        last = r.pickup_datetime


def test_longest_trips_per_day_order(spark, sf01):
    got = analyses.longest_trips_per_day(spark, sf01).collect()
    keys = [((r.pickup_datetime is not None), r.pickup_datetime, r.rank) for r in got]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2]))


def test_distance_by_rate_descending(spark, sf01):
    got = [r.total_distance for r in analyses.distance_by_rate(spark, sf01).collect()]
    assert got == sorted(got, reverse=True)
