"""Sale price model trained on cleaned sale records.

A random forest (Spark MLlib, trained as distributed jobs; all trees grow level
by level together, so training makes one pass over the data per tree level)
learns log price from the record's land use, city, size, age, bedrooms, vacancy
answer and sale month, plus a least-squares yearly trend so prices can be
projected past the last training year. Training rows are the cleaned records
before ``cutoff``; predictions are made for the records from then on, whose
prices are never used. Categories enter as their average distance from the trend, an
aggregate, so there may be any number of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.plans.cleaning import clean_sales
from tablecraft.sources.tables import read_table

CUTOFF = dt.date(2016, 1, 1)
CATEGORIES = ("land_use", "city", "sold_as_vacant")
PRIOR_SALES = 10  # weight of the trend against a category's own sales
NUMBERS = ("acreage", "bedrooms", "year_built", "month")
ROWS_PER_TASK = 100_000  # training rows that a task reads at once


def price_features(clean: DataFrame) -> DataFrame:
    out = clean.select(
        "unique_id",
        "sale_price",
        "sale_day",
        "land_use",
        F.trim("property_city").alias("city"),
        "sold_as_vacant",
        F.col("acreage").cast("double").alias("acreage"),
        F.col("bedrooms").cast("double").alias("bedrooms"),
        F.col("year_built").cast("double").alias("year_built"),
        F.month("sale_day").cast("double").alias("month"),
        (F.datediff("sale_day", F.lit(CUTOFF)) / F.lit(365.25)).alias("years"),
    )
    filled = {c: -1.0 for c in NUMBERS}
    flags = {f"{c}_missing": F.col(c).isNull().cast("double") for c in NUMBERS}
    cats = {c: F.coalesce(F.col(c), F.lit("(none)")) for c in CATEGORIES}
    return out.withColumns(flags).withColumns(cats).fillna(filled)


def category_effects(train: DataFrame, column: str) -> DataFrame:
    """(column, effect): how far a category's log prices lie from the trend, pulled to 0 where it has few sales."""
    effect = F.sum("residual") / (F.count(F.lit(1)) + F.lit(PRIOR_SALES))
    return train.groupBy(column).agg(effect.alias(f"{column}_effect"))


def with_effects(rows: DataFrame, effects: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` with the effect of each of their categories, 0 for unseen ones."""
    for column, table in effects.items():
        rows = rows.join(table, column, "left")
    return rows.fillna({f"{c}_effect": 0.0 for c in effects})


def dealt_out(rows: DataFrame, count: int, parts: int) -> DataFrame:
    """``rows`` in at least as many parts as their number asks for, so that more sales mean more tasks, not larger ones."""
    wanted = -(-count // ROWS_PER_TASK)
    return rows.repartition(wanted) if wanted > parts else rows


def fit_price_model(train: DataFrame, seed: int = 7):
    """Fit the trend, the category effects and the forest on feature rows with a positive price."""
    rows = train.filter(F.col("sale_price") > 0).withColumn("log_price", F.log("sale_price"))
    # the yearly trend is two model coefficients from one global aggregate
    coef = rows.agg(
        F.regr_slope("log_price", "years").alias("slope"),
        F.regr_intercept("log_price", "years").alias("intercept"),
        F.count(F.lit(1)).alias("sales"),
    ).first()
    trend = (coef.slope or 0.0, coef.intercept or 0.0)
    detrended = rows.withColumn("residual", F.col("log_price") - _trend_line(trend))
    effects = {c: category_effects(detrended, c) for c in CATEGORIES}
    inputs = [f"{c}_effect" for c in CATEGORIES] + list(NUMBERS) + [f"{c}_missing" for c in NUMBERS]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    forest = RandomForestRegressor(labelCol="residual", featuresCol="features", numTrees=60, maxDepth=10,
                                   maxBins=128, minInstancesPerNode=2, seed=seed)
    # the trees pass over their rows once per level, so these are stored
    ready = dealt_out(with_effects(detrended, effects).select("residual", *inputs), coef.sales, train.rdd.getNumPartitions()).checkpoint()
    return Pipeline(stages=[assembler, forest]).fit(ready), trend, effects


def _trend_line(trend: tuple[float, float]):
    slope, intercept = trend
    return F.lit(intercept) + F.lit(slope) * F.col("years")


def sale_price_model(clean: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Predicted price of every cleaned record from ``cutoff`` on, trained on earlier ones."""
    feats = price_features(clean).checkpoint()
    train = feats.filter((F.col("sale_day") < F.lit(cutoff)) & F.col("sale_price").isNotNull())
    target = feats.filter(F.col("sale_day") >= F.lit(cutoff)).drop("sale_price")
    model, trend, effects = fit_price_model(train)
    scored = model.transform(with_effects(target, effects))
    return scored.select("unique_id", F.exp(_trend_line(trend) + F.col("prediction")).alias("predicted_price"))


def sale_price_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return sale_price_model(clean_sales(read_table(spark, folder, "housing_records")))
