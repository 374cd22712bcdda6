"""Short-term forecasts of each country's daily new cases and doses, chosen by held-out error.

Two simple forecasters are fitted per country on its whole daily series, whose days count
less with age and hardly after four weeks: a flat level (the mean) and a damped trend (the
fitted line's value at the last day plus a slope whose effect fades by ``DAMPING`` per
day ahead). Which one a country gets is decided on its own history: both are fitted up to
``horizon`` days before the last report and scored on those last days; the one with the
smaller mean absolute error is refitted on everything and projected ``horizon`` days
ahead, floored at zero.

The table is read once and summed per country and day. All fits are sums over a country's
days, so their size is bounded by the calendar; no series is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.expressions import parse_count
from tablecraft.plans.epidemic import countries
from tablecraft.sources.tables import read_table

FORECAST_DAYS = 14
# Age in days at which a report counts half, and how steeply its weight fades around that.
HALF_WEIGHT_DAYS = 28
FADING = 12
# Share of the slope's effect kept from one day ahead to the next.
DAMPING = 0.8


def daily_cases(cases: DataFrame) -> DataFrame:
    """One row per (country, calendar day) with the day's summed new cases."""
    return countries(cases).groupBy("location", F.to_date("date").alias("day")).agg(
        F.sum("new_cases").alias("new_cases")
    )


def _fit(x: Column, y: Column) -> Column:
    """(mean, slope, level) of a country's days up to ``x`` = 0, newer days counting more."""
    weight = F.when((x <= 0) & y.isNotNull(), 1 / (1 + F.pow(-x / F.lit(float(HALF_WEIGHT_DAYS)), F.lit(FADING))))
    total = lambda value: F.sum(weight * value).over(Window.partitionBy("location"))
    n, mean_x, mean_y = total(F.lit(1.0)), total(x) / total(F.lit(1.0)), total(y) / total(F.lit(1.0))
    spread = total(x * x) / n - mean_x * mean_x
    slope = F.when(spread > 1e-9, (total(x * y) / n - mean_x * mean_y) / spread)
    return F.struct(mean_y.alias("mean"), slope.alias("slope"), (mean_y - slope * mean_x).alias("level"))


def _flat(fit: Column) -> Column:
    return F.greatest(fit["mean"], F.lit(0.0))


def _trend(fit: Column, h: Column) -> Column:
    """The line at its last day plus what the slope adds until day ``h``, the sum of DAMPING**i for i = 1..h."""
    phi = F.lit(DAMPING)
    steps = phi * (F.lit(1.0) - F.pow(phi, h)) / (F.lit(1.0) - phi)
    return F.greatest(F.coalesce(fit["level"] + fit["slope"] * steps, fit["mean"]), F.lit(0.0))


def fitted(daily: DataFrame, horizon: int, hidden: int = 0) -> DataFrame:
    """``daily`` with x, the days since the last known one, and each country's fit and chosen method.

    The last ``hidden`` days of each country count as unknown and have a positive x.
    """
    country = Window.partitionBy("location")
    x, y = F.col("x"), F.col("new_cases")
    placed = daily.withColumn("x", F.datediff("day", F.max("day").over(country)) + hidden)
    fits = placed.withColumns({"fit": _fit(x, y), "inner": _fit(x + horizon, y)})
    scored = (x > -horizon) & (x <= 0)
    error = lambda guess: F.avg(F.when(scored, F.abs(guess - y))).over(country)
    better = error(_trend(F.col("inner"), x + horizon)) < error(_flat(F.col("inner")))
    return fits.withColumn("method", F.when(better, F.lit("trend")).otherwise(F.lit("flat"))).drop("inner")


def _value(h: Column) -> Column:
    return F.when(F.col("method") == "trend", _trend(F.col("fit"), h)).otherwise(_flat(F.col("fit")))


def forecast_daily(daily: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Forecast rows (location, forecast_date, horizon_day, value, method) after each country's last day."""
    last = fitted(daily, horizon).filter((F.col("x") == 0) & F.col("fit.mean").isNotNull())
    rows = last.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon_day"))
    ahead = F.date_add("day", F.col("horizon_day")).cast("timestamp_ntz")
    return rows.select("location", ahead.alias("forecast_date"), "horizon_day", _value(F.col("horizon_day")).alias("value"), "method")


def case_trend_forecast(cases: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Forecast rows (location, forecast_date, horizon_day, forecast_new_cases, method)."""
    return forecast_daily(daily_cases(cases), horizon).withColumnRenamed("value", "forecast_new_cases")


def case_trend_backtest(cases: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Held-out check of the whole forecast procedure: each country's last ``horizon`` days are hidden.

    The forecast (method choice included) is made from the days before the cut
    and compared with what was reported on the hidden days. ``forecast_mae`` is
    its mean absolute error; ``naive_mae`` that of repeating the mean, the
    baseline the procedure has to match or beat.
    """
    hidden = fitted(daily_cases(cases), horizon, hidden=horizon).filter((F.col("x") > 0) & F.col("new_cases").isNotNull())
    return hidden.filter(F.col("fit.mean").isNotNull()).groupBy("location", "method").agg(
        F.count(F.lit(1)).alias("days_scored"),
        F.avg(F.abs(_value(F.col("x")) - F.col("new_cases"))).alias("forecast_mae"),
        F.avg(F.abs(_flat(F.col("fit")) - F.col("new_cases"))).alias("naive_mae"),
    )


def case_trend_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return case_trend_forecast(read_table(spark, folder, "case_reports"))


def case_trend_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    return case_trend_backtest(read_table(spark, folder, "case_reports"))


def daily_doses(vaccinations: DataFrame) -> DataFrame:
    """One row per (country, calendar day) with the day's parsed doses (exact repeats taken once).

    Named like the case series (``new_cases``) so the same forecasting steps apply.
    """
    rows = vaccinations.filter(F.col("continent").isNotNull()).distinct()
    return rows.groupBy("location", F.to_date("date").alias("day")).agg(
        F.sum(parse_count("new_vaccinations")).cast("double").alias("new_cases")
    )


def vaccination_dose_forecast(vaccinations: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Forecast of daily doses per country for ``horizon`` days, chosen like the case forecast."""
    return forecast_daily(daily_doses(vaccinations), horizon).withColumnRenamed("value", "forecast_doses")


def vaccination_dose_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return vaccination_dose_forecast(read_table(spark, folder, "vaccination_reports"))
