"""Raw-feed parsing against a plain-Python parser of the same line rules."""

import datetime as dt
import math
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from fareway import analyses
from fareway.sources import feed, tables

from helpers import assert_same_rows

INT = re.compile(r"[+-]?[0-9]+")
DBL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN")
TS = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})")
TYPES = ["s", "s", "s", "i", "s", "t", "t", "i", "i", "d", "d", "d", "d", "d"]


def _parse(cell, kind):
    if cell is None:
        return None, True
    if kind == "s":
        return cell, True
    if kind == "i":
        if INT.fullmatch(cell) and -(2**31) <= int(cell) < 2**31:
            return int(cell), True
        return None, False
    if kind == "d":
        return (float(cell), True) if DBL.fullmatch(cell) else (None, False)
    m = TS.fullmatch(cell)
    if not m:
        return None, False
    try:
        return dt.datetime(*map(int, m.groups())), True
    except ValueError:
        return None, False


def _data_lines(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "trip_feed_lines.parquet")).to_pylist()
    for r in t:
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1 or re.fullmatch(r"\s*", text):
            continue
        fields = [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in text.split(",")]
        cells = [(fields[i] if i < len(fields) and fields[i] != "" else None) for i in range(14)]
        yield r, text, fields, cells


def expected_scan(tables_dir):
    out = []
    for r, _, _, cells in _data_lines(tables_dir):
        out.append((r["file_name"], r["line_no"], *[_parse(c, k)[0] for c, k in zip(cells, TYPES)]))
    return out


def expected_quarantine(tables_dir):
    out = []
    for r, text, fields, cells in _data_lines(tables_dir):
        if len(fields) != 14:
            reason = "field_count"
        elif not all(_parse(c, k)[1] for c, k in zip(cells, TYPES)):
            reason = "bad_cell"
        else:
            continue
        out.append((r["line_id"], r["file_name"], r["line_no"], reason, text))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_matches_python_parser(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = analyses.feed_csv_scan(spark, d).collect()
    assert_same_rows(got, expected_scan(d))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_python_parser(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = analyses.feed_quarantine(spark, d).collect()
    assert_same_rows(got, expected_quarantine(d))
    reasons = {r.reason for r in got}
    assert reasons <= {"field_count", "bad_cell"}


def test_quarantine_accounts_for_every_line(spark, sf01):
    from fareway.sources import tables as T

    lines = T.trip_feed_lines(spark, sf01)
    data = feed.data_lines(lines).count()
    bad = feed.quarantine(lines).count()
    good = analyses.feed_csv_scan(spark, sf01).count()
    assert data == good
    assert bad < data


def test_cells_on_made_up_lines(spark):
    # Made-up feed lines covering the parse rules.
    rows = [
        (1, "f", 1, "header,whatever"),
        (2, "f", 2, 'M,H,"CMB",+7,N,2024-10-05 17:00:00,2024-02-30 10:00:00,1.5,-3,NaN,−1,1e5,.5,7.\r'),
        (3, "f", 3, "   "),
        (4, "f", 4, "M,H,V"),
        (5, "f", 5, "M,H,V,1,N,2024-10-05 23:59:60,2024-10-05 24:00:00,,,,,,,,extra"),
    ]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    got = {r.line_no: r for r in feed.scan_feed(lines).collect()}
    assert set(got) == {2, 4, 5}
    r = got[2]
    assert (r.vendor_id, r.rate_code, r.passenger_count, r.trip_time_in_secs) == ("CMB", 7, None, -3)
    assert r.pickup_datetime == dt.datetime(2024, 10, 5, 17, 0, 0) and r.dropoff_datetime is None
    assert math.isnan(r.trip_distance) and r.pickup_longitude is None and r.pickup_latitude is None
    assert r.dropoff_longitude == 0.5 and r.dropoff_latitude == 7.0
    assert got[4].rate_code is None and got[4].dropoff_latitude is None
    assert got[5].pickup_datetime is None and got[5].dropoff_datetime is None
    q = {r.line_no: r.reason for r in feed.quarantine(lines).collect()}
    assert q == {2: "bad_cell", 4: "field_count", 5: "field_count"}


def test_late_lines(spark, sf01):
    got = analyses.late_feed_lines(spark, sf01).collect()
    assert got and all(r.hours_late > 24 for r in got)
    for r in got:
        assert math.isclose(r.hours_late, (r.received_at - r.pickup_datetime).total_seconds() / 3600)


def test_resent_lines(spark, sf01):
    from collections import defaultdict

    groups = defaultdict(list)
    for r, text, _, _ in _data_lines(sf01):
        groups[text].append(r)
    want = [
        (t, len(rs), len({x["file_name"] for x in rs}), min(x["line_id"] for x in rs), max(x["line_id"] for x in rs))
        for t, rs in groups.items()
        if len(rs) >= 2
    ]
    assert_same_rows(analyses.feed_resent_lines(spark, sf01).collect(), want)


def test_file_summary_matches_python(spark, sf01):
    from collections import defaultdict

    got = {r.file_name: r for r in analyses.feed_file_summary(spark, sf01).collect()}
    t = pq.read_table(os.path.join(sf01, "trip_feed_lines.parquet")).to_pylist()
    lines = defaultdict(int)
    for r in t:
        lines[r["file_name"]] += 1
    data = defaultdict(int)
    bad = defaultdict(lambda: defaultdict(int))
    for r, text, fields, cells in _data_lines(sf01):
        data[r["file_name"]] += 1
    for line_id, file_name, line_no, reason, text in expected_quarantine(sf01):
        bad[file_name][reason] += 1
    assert set(got) == set(lines)
    for f, r in got.items():
        assert r.lines == lines[f] and r.data_lines == data[f]
        assert r.field_count_lines == bad[f]["field_count"] and r.bad_cell_lines == bad[f]["bad_cell"]
        assert r.blank_lines + r.data_lines + 1 == r.lines


def test_load_feed_routes_every_line_once(spark, sf01):

    from fareway.sources import tables as T

    lines = T.trip_feed_lines(spark, sf01)
    load = feed.load_feed(lines, tempfile.mkdtemp(prefix="feed-load-"))
    assert load["loaded"] + load["quarantined"] == feed.data_lines(lines).count()
    loaded = feed.loaded_trips(load)
    bad_ids = {r.line_id for r in feed.quarantined_lines(load).collect()}
    assert not bad_ids & {r.line_id for r in loaded.select("line_id").collect()}
    assert loaded.columns[:3] == ["line_id", "file_name", "line_no"] and len(loaded.columns) == 17


@pytest.mark.parametrize("text, loaded, bad", [("M,H,V,1,N,,,1,60,1.5,,,,", 2, 0), ("too,short", 0, 2)])
def test_a_feed_of_one_kind_of_lines_loads(spark, text, loaded, bad):
    rows = [(i, "f.csv", i, "header" if i == 1 else text) for i in (1, 2, 3)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    load = feed.load_feed(lines, tempfile.mkdtemp(prefix="feed-load-"))
    assert (load["loaded"], load["quarantined"]) == (loaded, bad)
    assert feed.loaded_trips(load).count() == loaded and feed.quarantined_lines(load).count() == bad


def test_parsing_compiles_to_methods_that_java_speeds_up(spark, sf001):
    """Methods of more than 8,000 bytes stay interpreted, which is several times slower."""
    plan = feed.scan_feed(tables.trip_feed_lines(spark, sf001))._jdf.queryExecution()
    code = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(plan, "codegen")
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000
