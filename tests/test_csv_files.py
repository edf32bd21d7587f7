"""Trip CSV files are read by the same line rules as the feed. All lines are made up for the tests."""

import os
import tempfile

from fareway.sources import csv

TAIL = "N,2024-10-05 10:00:00,2024-10-05 10:01:00,1,60,1.5,-73.9,40.7,-73.9,40.7"


def _read(spark, *files):
    folder = tempfile.mkdtemp(prefix="fareway-csv-")
    for i, text in enumerate(files):
        os.makedirs(f"{folder}/day{i}")
        with open(f"{folder}/day{i}/trips.csv", "w", newline="") as fh:
            fh.write(text)
    return csv.read_trips(spark, folder).orderBy("medallion").collect()


def test_exactly_the_first_line_of_each_file_is_a_header(spark):
    rows = _read(spark, f"\nM1,H,V,1,{TAIL}\n", f"M0,H,V,1,{TAIL}\n\nM2,H,V,1,{TAIL}", "header only\n", "", f"\r\nM3,H,V,1,{TAIL}\r\n")
    assert [r.medallion for r in rows] == ["M1", "M2", "M3"]
    assert rows[2].dropoff_latitude == 40.7


def test_quotes_never_hide_a_comma_or_a_line_end(spark):
    rows = _read(spark, f'h\nM1,H,"V,W",1,{TAIL}\nM2,"H","V",1,{TAIL}\nM3,"H,V,1,{TAIL}\nM4,H,V,1,{TAIL}\n')
    assert [(r.medallion, r.hack_license, r.vendor_id, r.rate_code) for r in rows] == [
        ("M1", "H", '"V', None), ("M2", "H", "V", 1), ("M3", '"H', "V", 1), ("M4", "H", "V", 1)]


def test_only_one_carriage_return_ends_a_line(spark):
    rows = _read(spark, f"h\nM1,H,V,1,{TAIL}\r\nM2,H,V,1,{TAIL}\r\r\n")
    assert [r.dropoff_latitude for r in rows] == [40.7, None]


def test_files_are_parsed_once(spark):
    path = tempfile.mkdtemp(prefix="fareway-csv-")
    with open(f"{path}/a.csv", "w") as fh:
        fh.write(f"h\nM1,H,V,1,{TAIL}\n")
    trips = csv.read_trips(spark, path)
    os.remove(f"{path}/a.csv")
    assert trips.count() == 1
