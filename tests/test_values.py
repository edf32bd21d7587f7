"""Values of results that have no expected-result SQL."""

import datetime as dt

import pytest

from fareway import analyses
from fareway.plans import modelling
from fareway.schema import TRIP_SCHEMA
from fareway.sources import tables


def test_table_profile_values(spark, sf01):
    rows = analyses.table_profile(spark, sf01).orderBy("position").collect()
    n = tables.trips(spark, sf01).count()
    assert [(r.column_name, r.data_type) for r in rows] == [(f.name, f.dataType.simpleString()) for f in TRIP_SCHEMA.fields]
    assert {(r.row_count, r.column_count) for r in rows} == {(n, 14)}


@pytest.mark.parametrize(
    "sample, whole",
    [(analyses.zero_trips_sample, analyses.zero_trips), (analyses.driver_moving_distance_sample, analyses.driver_moving_distance)],
)
def test_samples_are_rows_of_their_answer(spark, sf01, sample, whole):
    taken, answer = sample(spark, sf01), whole(spark, sf01)
    assert taken.count() == min(1000, answer.count())
    assert taken.exceptAll(answer).count() == 0


def test_late_lines_are_all_late_lines(spark, sf01):
    scanned = analyses.feed_csv_scan(spark, sf01).select("file_name", "line_no", "pickup_datetime")
    arrived = tables.trip_feed_lines(spark, sf01).select("file_name", "line_no", "line_id", "received_at")
    want = {
        r.line_id
        for r in scanned.join(arrived, ["file_name", "line_no"]).where("pickup_datetime is not null").collect()
        if r.received_at - r.pickup_datetime > dt.timedelta(hours=24)
    }
    got = [r.line_id for r in analyses.late_feed_lines(spark, sf01).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_tariff_rule_metrics_by_hand(spark, sf01):
    # The rule: code 2 from 15 miles, else code 1.
    rows = analyses.clean_trips(spark, sf01).select("rate_code", "trip_distance").collect()
    pairs = [(r.rate_code, 2 if r.trip_distance >= 15 else 1) for r in rows]
    got = modelling.rule_classification_metrics(tables.trips(spark, sf01)).first()
    assert got.accuracy == pytest.approx(sum(a == b for a, b in pairs) / len(pairs))
    precision = f1 = 0.0
    for label in {a for a, _ in pairs}:
        hit = sum(a == b == label for a, b in pairs)
        actual, given = sum(a == label for a, _ in pairs), sum(b == label for _, b in pairs)
        p, recall = hit / given if given else 0.0, hit / actual
        precision += p * actual / len(pairs)
        f1 += (2 * p * recall / (p + recall) if hit else 0.0) * actual / len(pairs)
    assert (got.weighted_precision, got.weighted_f1) == (pytest.approx(precision), pytest.approx(f1))
    assert got.weighted_recall == pytest.approx(got.accuracy)
