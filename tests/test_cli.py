"""The command-line runner lists reports and runs one into a table."""

from __future__ import annotations

from tablecraft.__main__ import main, reports
from tablecraft.plans import transit


def test_lists_reports(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"busiest_stops", "clean_housing_records", "stream_daily_totals", "case_trend_forecast"} <= set(names)
    assert set(names) == set(reports())


def test_runs_report_into_table(spark, sf, capsys):
    assert main(["run", "busiest_stops", "--tables", sf, "--out", "cli_busiest"], spark=spark) == 0
    assert "cli_busiest: " in capsys.readouterr().out
    assert spark.table("cli_busiest").count() == transit.busiest_stops_job(spark, sf).count()
