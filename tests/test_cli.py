"""The command line runs analyses in the current session."""

import os

from fareway.__main__ import main


def test_list(capsys):
    assert main(["list"]) == 0
    assert "rush_hour_hotspots" in capsys.readouterr().out


def test_run_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "vendors")
    assert main(["run", "vendor_averages", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf001, "trips.parquet")).select("vendor_id").distinct().count()


def test_report(spark, sf001, tmp_path):
    assert main(["report", "--tables", sf001, "--out", str(tmp_path / "report")]) == 0
    assert len(os.listdir(tmp_path / "report")) == 6
