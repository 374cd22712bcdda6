"""Epidemic panel reports: rates, peaks, daily totals and running vaccination coverage.

The case panel mixes country rows with roll-up rows (continents, the world,
income groups) that carry a NULL continent; country reports filter those out
first. Cumulative counts arrive as text and are parsed with
``tablecraft.functions.expressions.parse_count``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import expressions as X
from tablecraft.operators.relational import running_sum
from tablecraft.session import shared_dir
from tablecraft.sources import tables
from tablecraft.sources.tables import read_table

# Column types of the staged coverage table.
COVERAGE_STAGE_DDL = (
    "continent STRING, location STRING, date TIMESTAMP_NTZ, population DECIMAL(18,0), "
    "new_vaccinations DECIMAL(18,0), running_vaccinations DECIMAL(18,0)"
)
COVERAGE_STAGE_TABLE = "vaccination_coverage_stage"
COVERAGE_VIEW = "vaccination_coverage_published"
STORED_COVERAGE_VIEW = "stored_vaccination_coverage"


def countries(cases: DataFrame) -> DataFrame:
    """Country rows only: roll-up rows carry a NULL continent."""
    return cases.filter(F.col("continent").isNotNull())


def location_rows(cases: DataFrame, location: str | None = None, iso_code: str | None = None) -> DataFrame:
    """Rows of one location, named exactly or through its iso_code.

    Naming by iso_code is resolved with a semi join against the panel itself, so
    no value is fetched to the driver.
    """
    if location is not None:
        return cases.filter(F.col("location") == F.lit(location))
    if iso_code is None:
        raise ValueError("give a location or an iso_code")
    names = cases.filter(F.col("iso_code") == F.lit(iso_code)).select("location").distinct()
    return cases.join(names, "location", "left_semi")


def country_series(cases: DataFrame) -> DataFrame:
    return countries(cases).select(
        "location", "date", "total_cases", "new_cases", "total_deaths", "population"
    ).orderBy("location", "date")


def fatality_rate(cases: DataFrame, location: str | None = None, iso_code: str | None = None) -> DataFrame:
    """Cumulative deaths as a percentage of cumulative cases for one country, by date."""
    rows = countries(location_rows(cases, location, iso_code))
    return rows.select(
        "location",
        "date",
        "total_cases",
        "total_deaths",
        X.percentage(X.parse_count("total_deaths"), X.parse_count("total_cases")).alias("death_pct"),
    ).orderBy("date")


def infection_rate(cases: DataFrame, location: str | None = None, iso_code: str | None = None) -> DataFrame:
    """Cumulative cases as a percentage of population for one location, roll-up or not."""
    rows = location_rows(cases, location, iso_code)
    return rows.select(
        "location",
        "date",
        "population",
        "total_cases",
        X.percentage(X.parse_count("total_cases"), "population").alias("infected_pct"),
    ).orderBy("date")


def peak_infection_by_country(cases: DataFrame) -> DataFrame:
    """Highest case count and highest infected share per (country, population)."""
    n = X.parse_count("total_cases")
    return (
        countries(cases)
        .groupBy("location", "population")
        .agg(
            F.max(n).alias("peak_cases"),
            F.max(X.percentage(n, "population")).alias("infected_pct"),
        )
        .orderBy(F.col("infected_pct").desc_nulls_last())
    )


def peak_deaths_by_country(cases: DataFrame) -> DataFrame:
    """Highest cumulative death count per country, compared as numbers."""
    return (
        countries(cases)
        .groupBy("location")
        .agg(F.max(X.parse_count("total_deaths").cast("int")).alias("peak_deaths"))
        .orderBy(F.col("peak_deaths").desc_nulls_last())
    )


def peak_deaths_by_continent(cases: DataFrame) -> DataFrame:
    """Highest cumulative death count of any single country per continent (not a sum)."""
    return (
        countries(cases)
        .groupBy("continent")
        .agg(F.max(X.parse_count("total_deaths").cast("int")).alias("peak_deaths"))
        .orderBy(F.col("peak_deaths").desc_nulls_last())
    )


def daily_totals(cases: DataFrame) -> DataFrame:
    """New cases and deaths summed over countries per day, deaths as a share of cases."""
    return (
        countries(cases)
        .groupBy("date")
        .agg(F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths"))
        .select("date", "total_cases", "total_deaths", X.percentage("total_deaths", "total_cases").alias("death_pct"))
        .orderBy("date")
    )


def overall_totals(cases: DataFrame) -> DataFrame:
    """The same over all dates: exactly one row, even for empty input."""
    return (
        countries(cases)
        .agg(F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths"))
        .select("total_cases", "total_deaths", X.percentage("total_deaths", "total_cases").alias("death_pct"))
    )


def paired_vaccinations(cases: DataFrame, vaccinations: DataFrame, countries_only: bool = True) -> DataFrame:
    """Case rows paired with vaccination rows of equal location and date (inner join).

    A date missing from either panel gives nothing; repeated reports multiply.
    """
    c = countries(cases) if countries_only else cases
    c = c.select("continent", "location", "date", "population")
    v = vaccinations.select("location", "date", X.parse_count("new_vaccinations").alias("new_vaccinations"))
    return c.join(v, ["location", "date"], "inner").select(
        "continent", "location", "date", "population", "new_vaccinations"
    )


def coverage_rows(cases: DataFrame, vaccinations: DataFrame, countries_only: bool = True) -> DataFrame:
    """Paired rows with the per-location running vaccination total (64-bit).

    Rows on one date share one total, NULLs are skipped and the total stays NULL
    until the first figure. The per-day subtotal over paired rows equals the
    number of case rows of that (location, date) times the sum of its vaccination
    figures, so it comes from two grouped aggregates of the raw panels; the
    window then runs over one row per location and day, and the pairs themselves
    are produced by a single join.
    """
    c = (countries(cases) if countries_only else cases).select("continent", "location", "date", "population")
    v = vaccinations.select("location", "date", X.parse_count("new_vaccinations").alias("new_vaccinations"))
    pairs = c.join(v, ["location", "date"], "inner")
    case_n = c.groupBy("location", "date").agg(F.count(F.lit(1)).alias("n"))
    vacc_s = v.groupBy("location", "date").agg(F.sum("new_vaccinations").alias("s"))
    daily = case_n.join(vacc_s, ["location", "date"]).select("location", "date", (F.col("n") * F.col("s")).alias("step"))
    w = Window.partitionBy("location").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.select("location", "date", F.sum("step").over(w).cast("bigint").alias("running_vaccinations"))
    return pairs.join(totals, ["location", "date"], "left").select(
        "continent", "location", "date", "population", "new_vaccinations", "running_vaccinations"
    )


def vaccination_coverage(cases: DataFrame, vaccinations: DataFrame, countries_only: bool = True) -> DataFrame:
    """Running vaccinations per country as a share of population, by location and date."""
    return (
        coverage_rows(cases, vaccinations, countries_only)
        .withColumn("vaccinated_pct", X.percentage("running_vaccinations", "population"))
        .orderBy("location", "date")
    )


def stage_coverage(
    spark: SparkSession,
    cases: DataFrame,
    vaccinations: DataFrame,
    table: str = COVERAGE_STAGE_TABLE,
) -> DataFrame:
    """Coverage of all locations, roll-ups included, through a typed staging table.

    Drops the table if it exists, creates it with declared types (counts as
    18-digit whole decimals), inserts the coverage rows and reads the table back,
    computing the percentage on read. Running it twice leaves the same rows.
    """
    tables.drop_table_if_exists(spark, table)
    tables.create_typed_table(spark, table, COVERAGE_STAGE_DDL)
    tables.insert_select(spark, table, coverage_rows(cases, vaccinations, countries_only=False))
    staged = spark.table(table)
    return staged.withColumn("vaccinated_pct", X.percentage("running_vaccinations", "population"))


# Spark SQL text of the published coverage view. A view defined by SQL text is
# analysed again on every read, so it reflects the source tables as they are
# then; the sources are substituted as relation references.
COVERAGE_VIEW_SPARK_SQL = """
WITH cases AS (
    SELECT continent, location, date, population FROM {cases} WHERE continent IS NOT NULL),
doses AS (
    SELECT location, date,
           CASE WHEN trim(new_vaccinations) RLIKE '^-?[0-9]+$'
                THEN try_cast(trim(new_vaccinations) AS BIGINT) END AS new_vaccinations
    FROM {vaccinations}),
daily AS (
    SELECT c.location, c.date, c.n * v.s AS step
    FROM (SELECT location, date, COUNT(*) AS n FROM cases GROUP BY location, date) c
    JOIN (SELECT location, date, SUM(new_vaccinations) AS s FROM doses GROUP BY location, date) v
      ON c.location = v.location AND c.date = v.date),
running AS (
    SELECT location, date,
           CAST(SUM(step) OVER (PARTITION BY location ORDER BY date
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
               AS running_vaccinations
    FROM daily)
SELECT c.continent, c.location, c.date, c.population, d.new_vaccinations, r.running_vaccinations
FROM cases c
JOIN doses d ON c.location = d.location AND c.date = d.date
LEFT JOIN running r ON c.location = r.location AND c.date = r.date
"""


def publish_coverage_view(
    spark: SparkSession, cases_ref: str, vaccinations_ref: str, name: str = COVERAGE_VIEW
) -> DataFrame:
    """Publish country coverage (without the percentage) as a temporary view.

    ``cases_ref`` and ``vaccinations_ref`` are relation references usable in SQL,
    such as a table name or ``parquet.`/path```. An existing view of that name is
    replaced.
    """
    body = COVERAGE_VIEW_SPARK_SQL.format(cases=cases_ref, vaccinations=vaccinations_ref)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {tables.quote(name)} AS {body}")
    return spark.table(name)


def stored_coverage_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Country coverage as a view that later sessions open by name; read here by a new session."""
    refs = {"cases": parquet_ref(folder, "case_reports"), "vaccinations": parquet_ref(folder, "vaccination_reports")}
    root = shared_dir(spark, "coverage")
    tables.store_view(spark, root, STORED_COVERAGE_VIEW, COVERAGE_VIEW_SPARK_SQL.format(**refs))
    return tables.open_view(spark.newSession(), root, STORED_COVERAGE_VIEW)


def parquet_ref(folder: str, name: str) -> str:
    return "parquet.`" + tables.table_path(folder, name).replace("`", "``") + "`"


# --- Further panel reports ---------------------------------------------------


def parse_case_measures(cases: DataFrame) -> DataFrame:
    """Cumulative counts parsed to 64-bit numbers, flagging text that is not a number."""
    return cases.select(
        "location",
        "date",
        X.parse_count("total_cases").alias("total_cases_n"),
        X.parse_count("total_deaths").alias("total_deaths_n"),
        (X.is_bad_count_text("total_cases") | X.is_bad_count_text("total_deaths")).alias("bad_text"),
    )


def continent_daily_totals(cases: DataFrame) -> DataFrame:
    return (
        countries(cases)
        .groupBy("continent", "date")
        .agg(
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
            F.count_distinct("location").alias("country_count"),
        )
        .orderBy("continent", "date")
    )


def week_start(ts: str) -> F.Column:
    """Monday on or before the timestamp's calendar day, as a date."""
    d = F.to_date(F.col(ts))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def weekly_case_totals(cases: DataFrame) -> DataFrame:
    return (
        countries(cases)
        .groupBy("location", week_start("date").alias("week_start"))
        .agg(
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
            F.count_distinct("date").alias("days_reported"),
        )
    )


def first_case_date(cases: DataFrame) -> DataFrame:
    return (
        countries(cases)
        .groupBy("location")
        .agg(
            F.min(F.when(F.col("new_cases") > 0, F.col("date"))).alias("first_case"),
            F.min(F.when(F.col("new_deaths") > 0, F.col("date"))).alias("first_death"),
        )
        .withColumn("days_to_first_death", F.datediff(F.to_date("first_death"), F.to_date("first_case")))
    )


def location_peak_day(cases: DataFrame) -> DataFrame:
    """The day of each country's largest new case count (earliest such day).

    A single aggregate: the minimum of (negated count, date) picks the largest
    count and, among equals, the earliest date.
    """
    best = (
        countries(cases)
        .filter(F.col("new_cases").isNotNull())
        .groupBy("location")
        .agg(F.min(F.struct((-F.col("new_cases")).alias("neg"), F.col("date").alias("date"))).alias("b"))
    )
    return best.select(
        "location", F.col("b.date").alias("peak_date"), (-F.col("b.neg")).alias("peak_new_cases")
    )


def rollup_locations(cases: DataFrame) -> DataFrame:
    return (
        cases.filter(F.col("continent").isNull())
        .groupBy("location")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("row_count"))
        .orderBy("location")
    )


def deaths_by_continent_sum(cases: DataFrame) -> DataFrame:
    """Sum over each continent's countries of their highest cumulative death count."""
    peaks = countries(cases).groupBy("continent", "location").agg(F.max(X.parse_count("total_deaths")).alias("peak"))
    return peaks.groupBy("continent").agg(
        F.sum("peak").cast("bigint").alias("total_deaths"),
        F.count_distinct("location").alias("country_count"),
    )


def vaccination_report_gaps(vaccinations: DataFrame) -> DataFrame:
    """Per location: report days, days without a dose figure and the longest gap between figures.

    Reports are reduced to one row per (location, date) first, so the window that
    measures gaps runs over calendar days, not over raw reports.
    """
    days = vaccinations.groupBy("location", F.to_date("date").alias("day")).agg(
        F.max(X.parse_count("new_vaccinations").isNotNull()).alias("has_value")
    )
    valued = days.filter("has_value")
    w = Window.partitionBy("location").orderBy("day")
    gaps = (
        valued.select("location", F.datediff("day", F.lag("day").over(w)).alias("gap"))
        .groupBy("location")
        .agg(F.max("gap").alias("max_gap_days"))
    )
    counts = days.groupBy("location").agg(
        F.count(F.lit(1)).alias("report_days"), F.count(F.when(~F.col("has_value"), 1)).alias("missing_days")
    )
    return counts.join(gaps, "location", "left").select(
        "location", "report_days", "missing_days", F.col("max_gap_days").cast("int")
    )


def reported_vs_running_vaccinations(vaccinations: DataFrame) -> DataFrame:
    """Reports whose stated cumulative total disagrees with the running sum of daily figures."""
    rows = vaccinations.distinct().select(
        "location",
        "date",
        X.parse_count("total_vaccinations").alias("reported_total"),
        X.parse_count("new_vaccinations").alias("new_n"),
    )
    with_sum = running_sum(rows, ["location"], "date", "new_n", "running_sum")
    return with_sum.filter(
        F.col("reported_total").isNotNull()
        & (F.col("running_sum").isNull() | (F.col("reported_total") != F.col("running_sum")))
    ).select(
        "location",
        "date",
        "reported_total",
        F.col("running_sum").cast("bigint").alias("running_sum"),
        (F.col("reported_total") - F.col("running_sum")).cast("bigint").alias("difference"),
    )


def case_report_conflicts(cases: DataFrame) -> DataFrame:
    """Location-days reported more than once with different figures."""
    return (
        cases.distinct()
        .groupBy("location", "date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("new_cases").alias("min_new_cases"),
            F.max("new_cases").alias("max_new_cases"),
        )
        .filter(F.col("versions") >= 2)
    )


def rolling_7day_cases(cases: DataFrame) -> DataFrame:
    """Seven-day average of new cases per country and report date, by calendar day.

    Reports are first summed per (location, date); a RANGE window over the day
    number then covers the six days before and the day itself, so missing dates
    add nothing.
    """
    daily = countries(cases).groupBy("location", "date").agg(
        F.sum(F.coalesce(F.col("new_cases"), F.lit(0.0))).alias("cases")
    )
    daynum = F.unix_date(F.to_date("date"))
    w = Window.partitionBy("location").orderBy(daynum).rangeBetween(-6, 0)
    return daily.select(
        "location",
        "date",
        (F.sum("cases").over(w) / F.lit(7.0)).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
    )


# --- Jobs over a folder of raw tables ---------------------------------------


def _cases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "case_reports")


def _vaccinations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vaccination_reports")


def country_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return country_series(_cases(spark, folder))


def fatality_rate_job(
    spark: SparkSession, folder: str, location: str | None = None, iso_code: str | None = None
) -> DataFrame:
    return fatality_rate(_cases(spark, folder), location, iso_code)


def infection_rate_job(
    spark: SparkSession, folder: str, location: str | None = None, iso_code: str | None = None
) -> DataFrame:
    return infection_rate(_cases(spark, folder), location, iso_code)


def peak_infection_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return peak_infection_by_country(_cases(spark, folder))


def peak_deaths_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return peak_deaths_by_country(_cases(spark, folder))


def peak_deaths_by_continent_job(spark: SparkSession, folder: str) -> DataFrame:
    return peak_deaths_by_continent(_cases(spark, folder))


def daily_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_totals(_cases(spark, folder))


def overall_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return overall_totals(_cases(spark, folder))


def vaccination_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return vaccination_coverage(_cases(spark, folder), _vaccinations(spark, folder))


def vaccination_coverage_staged_job(spark: SparkSession, folder: str) -> DataFrame:
    return stage_coverage(spark, _cases(spark, folder), _vaccinations(spark, folder))


def vaccination_coverage_view_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_coverage_view(
        spark, parquet_ref(folder, "case_reports"), parquet_ref(folder, "vaccination_reports")
    )


def parse_case_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_case_measures(_cases(spark, folder))


def continent_daily_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return continent_daily_totals(_cases(spark, folder))


def weekly_case_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_case_totals(_cases(spark, folder))


def first_case_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_case_date(_cases(spark, folder))


def location_peak_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return location_peak_day(_cases(spark, folder))


def rollup_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    return rollup_locations(_cases(spark, folder))


def deaths_by_continent_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    return deaths_by_continent_sum(_cases(spark, folder))


def vaccination_report_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return vaccination_report_gaps(_vaccinations(spark, folder))


def reported_vs_running_vaccinations_job(spark: SparkSession, folder: str) -> DataFrame:
    return reported_vs_running_vaccinations(_vaccinations(spark, folder))


def case_report_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return case_report_conflicts(_cases(spark, folder))


def rolling_7day_cases_job(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_7day_cases(_cases(spark, folder))


def continent_daily_vaccinations(vaccinations: DataFrame) -> DataFrame:
    """New doses per continent and day, summed over its countries' reports.

    Exact repeat reports are taken once; a report without a parsed daily figure
    adds nothing. ``reporting_countries`` counts the countries with a figure.
    """
    rows = vaccinations.filter(F.col("continent").isNotNull()).distinct().withColumn(
        "doses", X.parse_count("new_vaccinations")
    )
    return rows.groupBy("continent", "date").agg(
        F.sum("doses").alias("new_vaccinations"),
        F.count_distinct(F.when(F.col("doses").isNotNull(), F.col("location"))).alias("reporting_countries"),
    )


def continent_daily_vaccinations_job(spark: SparkSession, folder: str) -> DataFrame:
    return continent_daily_vaccinations(_vaccinations(spark, folder))


def continent_vaccination_coverage(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running doses per continent and date as a share of the continent's population.

    Each country's running total (from the country coverage) counts from its
    latest report on or before the date. Instead of looking that up for every
    country and date, each country's day-to-day increments are summed per
    continent and day and then accumulated: the running sum of the increments
    is the sum of the carried-forward totals. Both windows run over calendar
    days. The total is NULL until some country of the continent has a figure;
    the population is the sum over all its countries, with or without doses reported.
    """
    cov = coverage_rows(cases, vaccinations, countries_only=True).select(
        "continent", "location", "date", "population", "running_vaccinations"
    )
    days = cov.groupBy("continent", "location", "date").agg(F.max("running_vaccinations").alias("running"))
    wl = Window.partitionBy("continent", "location").orderBy("date")
    steps = days.select(
        "continent", "date",
        (F.coalesce("running", F.lit(0)) - F.coalesce(F.lag("running").over(wl), F.lit(0))).alias("step"),
        F.col("running").isNotNull().cast("int").alias("has_value"),
    )
    per_day = steps.groupBy("continent", "date").agg(F.sum("step").alias("step"), F.max("has_value").alias("has"))
    wc = Window.partitionBy("continent").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_day.select(
        "continent", "date",
        F.when(F.max("has").over(wc) == 1, F.sum("step").over(wc)).cast("bigint").alias("running_vaccinations"),
    )
    population = (
        countries(cases).groupBy("continent", "location").agg(F.max("population").alias("p"))
        .groupBy("continent").agg(F.sum("p").alias("population"))
    )
    return totals.join(population, "continent").select(
        "continent", "date", "running_vaccinations", "population",
        X.percentage("running_vaccinations", "population").alias("vaccinated_pct"),
    )


def continent_vaccination_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return continent_vaccination_coverage(_cases(spark, folder), _vaccinations(spark, folder))


ANOMALY_WINDOW_DAYS = 28
ANOMALY_SIGMAS = 4.0


def location_case_anomalies(
    cases: DataFrame, window_days: int = ANOMALY_WINDOW_DAYS, sigmas: float = ANOMALY_SIGMAS
) -> DataFrame:
    """Country days whose new cases lie more than ``sigmas`` standard deviations from the previous days.

    Reports are summed per (country, day); each day is compared with the mean and
    sample standard deviation of the country's days in the ``window_days``
    before it (at least two, with some spread). A window over the day number per
    country keeps the work bounded by the calendar.
    """
    daily = countries(cases).groupBy("location", F.to_date("date").alias("day")).agg(
        F.sum("new_cases").alias("new_cases")
    ).filter(F.col("new_cases").isNotNull())
    w = Window.partitionBy("location").orderBy(F.unix_date("day")).rangeBetween(-window_days, -1)
    scored = daily.select(
        "location", "day", "new_cases",
        F.avg("new_cases").over(w).alias("recent_mean"),
        F.stddev_samp("new_cases").over(w).alias("recent_sd"),
        F.count(F.lit(1)).over(w).alias("recent_days"),
    )
    z = (F.col("new_cases") - F.col("recent_mean")) / F.col("recent_sd")
    return scored.filter((F.col("recent_days") >= 2) & (F.col("recent_sd") > 0) & (F.abs(z) > sigmas)).select(
        "location", "day", "new_cases", "recent_mean", "recent_sd", z.alias("z_score")
    )


def location_case_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    return location_case_anomalies(_cases(spark, folder))
