"""Physical-plan properties of the reports: no Python UDFs, no Cartesian products, one scan where promised."""

from __future__ import annotations

import pytest

from tablecraft.plans import building_blocks, cleaning, epidemic, transit
from tablecraft.sources.tables import read_table

BAD_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

JOBS = [
    transit.trip_durations_job, transit.stop_search_job, transit.replacement_card_usage_job,
    transit.busiest_stops_job, transit.busiest_stops_per_route_job, transit.rides_per_card_job,
    transit.yearly_route_ridership_job, transit.ride_arrival_delays_job, transit.unknown_card_rides_job,
    transit.approx_distinct_riders_per_stop_job, transit.approx_heavy_hitter_stops_job,
    epidemic.vaccination_coverage_job, epidemic.rolling_7day_cases_job, epidemic.peak_infection_by_country_job,
    epidemic.reported_vs_running_vaccinations_job, epidemic.vaccination_report_gaps_job,
    cleaning.fill_property_address_job, cleaning.find_duplicate_sales_job, cleaning.remove_duplicate_sales_job,
    cleaning.duplicate_groups_summary_job, cleaning.null_address_report_job, cleaning.repeat_sale_price_change_job,
    building_blocks.join_self_unequal, building_blocks.correlated_count,
    transit.route_transfers_job, transit.rides_after_expiry_job, transit.overlapping_driver_trips_job,
    epidemic.continent_vaccination_coverage_job, epidemic.continent_daily_vaccinations_job,
    cleaning.parcel_price_index_job, transit.driver_rest_gaps_job, transit.stop_hourly_profile_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert not [n for n in BAD_NODES if n in plan], plan


def test_busiest_stops_reads_rides_once(spark, sf):
    plan = transit.busiest_stops_job(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_scans_prune_columns_and_push_filters(spark, sf):
    df = transit.trip_durations(read_table(spark, sf, "bus_trips"), read_table(spark, sf, "drivers"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(trip_date), GreaterThanOrEqual(trip_date,2020-01-01)" in plan
    stops = _plan(transit.busiest_stops_job(spark, sf))
    assert "ReadSchema: struct<ride_date:date,board_stop:bigint,alight_stop:bigint>" in stops


def test_cleaning_shuffles_only_for_donors_and_copies(spark, sf):
    plan = cleaning.clean_sales(read_table(spark, sf, "housing_records"))._jdf.queryExecution().executedPlan()
    text = plan.toString()
    # one exchange for the per-parcel donors, one for the copies; the fill join itself broadcasts or
    # shuffles only the rows that lack an address
    assert text.count("Exchange hashpartitioning") <= 3


def test_bucketed_tables_join_without_shuffle(spark, sf):
    from tablecraft.sources.tables import write_bucketed

    rides = write_bucketed(read_table(spark, sf, "card_rides"), "rides_by_card", "card_id", 8)
    cards = write_bucketed(read_table(spark, sf, "fare_cards"), "cards_by_card", "card_id", 8)
    usage = transit.rides_per_card(cards, rides)
    plan = _plan(usage)
    assert "Exchange hashpartitioning" not in plan, plan
    expected = transit.rides_per_card(read_table(spark, sf, "fare_cards"), read_table(spark, sf, "card_rides"))
    assert sorted(map(tuple, usage.collect())) == sorted(map(tuple, expected.collect()))


def test_cleaning_uses_aggregates_not_windows(spark, sf):
    plan = _plan(cleaning.clean_sales(read_table(spark, sf, "housing_records")))
    assert "Window" not in plan


def test_ranking_limits_groups_before_shuffle(spark, sf):
    plan = _plan(transit.busiest_stops_job(spark, sf))
    assert "WindowGroupLimit" in plan
