"""Shared licences and the scan below them, against a comparison of all pairs."""

import datetime as dt
import random

import pytest

from fareway.operators.sequence import with_max_of_others
from fareway.plans import audits
from fareway.sources import tables

from helpers import assert_same_rows


@pytest.mark.parametrize("hot_min_rows", [10**9, 40, 4])
def test_max_of_others_equals_all_pairs(spark, hot_min_rows):
    # Made-up rows: few distinct times and values, so ties of every kind occur.
    draw = random.Random(hot_min_rows)
    rows = [(draw.choice("AAAB"), draw.randrange(25), draw.choice("pqrs"), draw.randrange(12)) for _ in range(400)]
    rows += [("C", 1, "p", 5), ("D", 1, "p", 5), ("D", 1, "p", 7), (None, 1, "p", 3), (None, 2, "q", 1)]
    df = spark.createDataFrame(rows, "k string, at int, g string, v int")
    want = [(k, at, g, v, max((w for l, t, h, w in rows if l == k and t <= at and h != g), default=None)) for k, at, g, v in rows]
    assert_same_rows(with_max_of_others(df, "k", "at", "g", "v", hot_min_rows=hot_min_rows).collect(), want)


def test_licences_conflict_only_while_another_cab_is_under_way(spark):
    at = lambda minute: dt.datetime(2024, 10, 5, 12, minute)
    rows = [
        ("touching", "A", at(0), at(10)), ("touching", "B", at(10), at(20)),  # over just as the other begins
        ("together", "A", at(0), at(10)), ("together", "B", at(0), at(10)),
        ("ended", "A", at(0), at(0)), ("ended", "B", at(0), at(10)),  # only the trip without duration conflicts
        ("same cab", "A", at(0), at(10)), ("same cab", "A", at(5), at(15)),
        ("copies", "A", at(0), at(30)), ("copies", "B", at(5), at(6)), ("copies", "B", at(5), at(6)), ("copies", None, at(7), at(8)),
    ]
    trips = spark.createDataFrame(rows, "hack_license string, medallion string, pickup_datetime timestamp, dropoff_datetime timestamp")
    got = {r.hack_license: (r.trips, r.cabs, r.conflicting_trips, r.first_conflict) for r in audits.shared_licences(trips).collect()}
    assert got == {"together": (2, 2, 2, at(0)), "ended": (2, 2, 1, at(0)), "copies": (3, 2, 2, at(5))}


def test_shared_licences_of_hot_drivers_on_real_data(spark, sf01):
    trips = tables.trips(spark, sf01)
    assert_same_rows(audits.shared_licences(trips, hot_min_rows=50).collect(), audits.shared_licences(trips).collect())
