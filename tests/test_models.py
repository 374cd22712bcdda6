"""Model-based reports: held-out accuracy of the price model, forecast against a direct fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecraft.plans import cleaning, forecast, pricing


def test_price_model_held_out_error(spark, sf):
    clean = cleaning.clean_sales(cleaning.read_table(spark, sf, "housing_records"))
    pred = pricing.sale_price_model(clean)
    later = clean.filter(F.col("sale_day") >= F.lit(pricing.CUTOFF))
    assert pred.count() == later.count()
    assert pred.filter(F.col("predicted_price") <= 0).count() == 0
    joined = pred.join(later.select("unique_id", "sale_price"), "unique_id").filter("sale_price is not null")
    err = joined.select(F.median(F.abs(F.col("predicted_price") - F.col("sale_price")) / F.col("sale_price"))).first()[0]
    assert err <= 0.30


def _damped(h):
    return sum(forecast.DAMPING ** i for i in range(1, h + 1))


def _direct_fit(ys):
    """Mean, slope and last value of the weighted line through a series."""
    age = np.arange(len(ys))[::-1]
    weights = 1 / (1 + (age / forecast.HALF_WEIGHT_DAYS) ** forecast.FADING)
    slope, level = np.polyfit(-age, ys, 1, w=np.sqrt(weights))
    return np.average(ys, weights=weights), slope, level


def test_more_sales_train_in_more_tasks(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(pricing, "ROWS_PER_TASK", 10, raising=False)
    monkeypatch.setattr(pricing.Pipeline, "fit", lambda self, rows: seen.append((rows.count(), rows.rdd.getNumPartitions())))
    sales = spark.range(0, 200, 1, 1).selectExpr(
        "id AS unique_id", "100000D + id AS sale_price", "date_add(DATE'2014-01-01', CAST(id AS INT)) AS sale_day", "'HOUSE' AS land_use",
        "'X' AS property_city", "'No' AS sold_as_vacant", "1D AS acreage", "3 AS bedrooms", "1980 AS year_built",
    )
    pricing.fit_price_model(pricing.price_features(sales))
    assert seen == [(200, 20)]


def test_forecast_matches_direct_fit(spark):
    d0 = dt.datetime(2021, 3, 1)
    rows = []
    rng = np.random.default_rng(3)
    for loc, base, step in (("A", 100.0, 2.0), ("B", 500.0, -3.0)):
        for i in range(60):
            rows.append(("C", loc, d0 + dt.timedelta(days=i), float(base + step * i + rng.normal(0, 1))))
    rows.append(("C", "A", d0 + dt.timedelta(days=59), None))
    cases = spark.createDataFrame(rows, "continent string, location string, date timestamp_ntz, new_cases double")
    got = forecast.case_trend_forecast(cases).orderBy("location", "horizon_day").collect()
    assert len(got) == 28 and {r.method for r in got} == {"trend"}
    for loc in ("A", "B"):
        ys = [r[3] for r in rows if r[1] == loc and r[3] is not None]
        _, slope, intercept = _direct_fit(ys)
        mine = [r.forecast_new_cases for r in got if r.location == loc]
        want = [max(0.0, intercept + slope * _damped(h)) for h in range(1, 15)]
        assert np.allclose(mine, want, rtol=1e-6, atol=1e-6)
    assert got[0].forecast_date == d0 + dt.timedelta(days=60)


def test_level_series_forecast_stays_at_level(spark):
    d0 = dt.datetime(2021, 3, 1)
    rng = np.random.default_rng(11)
    ys = [float(50 + rng.normal(0, 10)) for _ in range(60)]
    cases = spark.createDataFrame(
        [("C", "F", d0 + dt.timedelta(days=i), y) for i, y in enumerate(ys)],
        "continent string, location string, date timestamp_ntz, new_cases double",
    )
    got = forecast.case_trend_forecast(cases).collect()
    # whichever method wins on this noise, the forecast stays near the level
    assert all(abs(r.forecast_new_cases - 50) < 20 for r in got)
    if got[0].method == "flat":
        assert all(r.forecast_new_cases == pytest.approx(_direct_fit(ys)[0]) for r in got)


def test_backtest_matches_direct_computation(spark):
    d0 = dt.datetime(2021, 3, 1)
    rng = np.random.default_rng(5)
    ys = [float(max(0.0, 200 + 4 * i + rng.normal(0, 5))) for i in range(60)]
    rows = [("C", "A", d0 + dt.timedelta(days=i), y) for i, y in enumerate(ys)]
    cases = spark.createDataFrame(rows, "continent string, location string, date timestamp_ntz, new_cases double")
    got = forecast.case_trend_backtest(cases).first()
    known, hidden = ys[:46], ys[46:]
    mean, slope, intercept = _direct_fit(known)
    preds = [max(0.0, intercept + slope * _damped(h)) for h in range(1, 15)]
    assert got.method == "trend" and got.days_scored == 14
    assert got.forecast_mae == pytest.approx(np.mean(np.abs(np.array(preds) - hidden)), rel=1e-9)
    assert got.naive_mae == pytest.approx(np.mean(np.abs(mean - np.array(hidden))), rel=1e-9)
    assert got.forecast_mae < got.naive_mae


def test_backtest_on_tables(spark, sf):
    out = forecast.case_trend_backtest_job(spark, sf)
    assert out.filter((F.col("days_scored") < 1) | (F.col("days_scored") > 14)).count() == 0
    assert out.count() > 0
    fc = forecast.case_trend_forecast_job(spark, sf)
    assert fc.filter(F.col("forecast_new_cases") < 0).count() == 0


def test_dose_forecast_uses_case_procedure(spark):
    d0 = dt.datetime(2021, 3, 1)
    rows = [("X", "C", "A", d0 + dt.timedelta(days=i), None, str(1000 + 20 * i)) for i in range(60)]
    rows.append(rows[10])  # an exact repeat report: taken once
    vacc = spark.createDataFrame(
        rows, "iso_code string, continent string, location string, date timestamp_ntz, "
        "total_vaccinations string, new_vaccinations string",
    )
    got = forecast.vaccination_dose_forecast(vacc).orderBy("horizon_day").collect()
    assert len(got) == 14 and got[0].method == "trend"
    _, slope, intercept = _direct_fit([1000.0 + 20 * i for i in range(60)])
    assert got[0].forecast_doses == pytest.approx(intercept + slope * _damped(1), rel=1e-9)


def test_dose_forecast_on_tables(spark, sf):
    out = forecast.vaccination_dose_forecast_job(spark, sf)
    assert out.count() > 0 and out.filter(F.col("forecast_doses") < 0).count() == 0
