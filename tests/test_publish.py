"""Publishing entry points: every report written under its name, reruns replace outputs."""

from __future__ import annotations

from tablecraft.plans import epidemic, publish, transit


def test_transit_reports_written_and_replaced(spark, sf):
    first = {r.report: r.row_count for r in publish.publish_transit_reports(spark, sf, prefix="t_").collect()}
    assert set(first) == set(publish.TRANSIT_REPORTS)
    for name, job in publish.TRANSIT_REPORTS.items():
        assert first[name] == job(spark, sf).count() == spark.table(f"t_{name}").count()
    again = {r.report: r.row_count for r in publish.publish_transit_reports(spark, sf, prefix="t_").collect()}
    assert again == first
    assert spark.table("t_busiest_stops").count() == transit.busiest_stops_job(spark, sf).count()


def test_epidemic_reports_written_and_replaced(spark, sf):
    out = publish.publish_epidemic_reports(spark, sf, iso_code="XAAA", prefix="e_")
    first = {r.report: r.row_count for r in out.collect()}
    assert first["fatality_rate"] == epidemic.fatality_rate_job(spark, sf, iso_code="XAAA").count()
    assert first["vaccination_coverage"] == spark.table("e_vaccination_coverage").count()
    assert epidemic.COVERAGE_STAGE_TABLE not in first and spark.table(epidemic.COVERAGE_STAGE_TABLE).count() > 0
    assert spark.table(epidemic.COVERAGE_VIEW).count() == epidemic.vaccination_coverage_job(spark, sf).count()
    again = {r.report: r.row_count for r in publish.publish_epidemic_reports(spark, sf, iso_code="XAAA", prefix="e_").collect()}
    assert again == first
