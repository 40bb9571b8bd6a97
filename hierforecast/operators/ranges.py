"""Forecast ranges that fit together across the hierarchy.

A training week's relative errors, taken for all series at once, are one scenario for a
week to come. Scenarios are summed upward like sales, so a parent's range knows
how its series err together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierforecast.functions.numeric import floor_at
from hierforecast.operators.hierarchy import roll_up
from hierforecast.spec import KEYS, TIME


def forecast_ranges(test: DataFrame, train: DataFrame, one_in: int = 20) -> DataFrame:
    """Test rows of all levels with forecast, lower and upper: level, store, dept, date, actual, forecast, lower, upper.

    A series' base forecasts are scaled to its training sales. `lower` and `upper` leave
    out one in `one_in` scenarios at each end. A series without training sales
    or forecasts worth 1 keeps its base forecast in every scenario.
    """
    weeks = sorted(r[TIME] for r in train.select(TIME).distinct().collect())
    names = [f"s{t}" for t in range(len(weeks))]
    rank = max((len(weeks) + 1) // one_in, 1)
    sums = train.groupBy(*KEYS).agg(F.sum("actual").alias("a"), F.sum("base_forecast").alias("b"), F.avg("actual").alias("m"))
    scale = sums.where("a >= 1 and b >= 1").select(*KEYS, (F.col("a") / F.col("b")).alias("g"), "m")
    error = (F.col("actual") - F.col("g") * F.col("base_forecast")) / F.col("m")
    # One row for each series: its relative error in every training week, 0 where it has none.
    errors = train.join(scale, list(KEYS)).groupBy(*KEYS, "g").agg(
        *[F.coalesce(F.sum(F.when(F.col(TIME) == F.lit(w), error)), F.lit(0.0)).alias(s) for w, s in zip(weeks, names, strict=True)])
    scaled = F.coalesce("g", F.lit(1.0)) * F.col("base_forecast")
    leaves = test.join(errors, list(KEYS), "left").select(
        *KEYS, TIME, "actual", floor_at(scaled).alias("forecast"), *[floor_at(scaled * (1 + F.coalesce(s, F.lit(0.0)))).alias(s) for s in names])
    rows = roll_up(leaves, {c: F.sum(c) for c in ("actual", "forecast", *names)})
    ordered = F.array_sort(F.array(*names))
    return rows.select("level", *KEYS, TIME, "actual", "forecast", F.element_at(ordered, rank).alias("lower"), F.element_at(ordered, -rank).alias("upper"))


def coverage(ranges: DataFrame) -> DataFrame:
    """Per level, its rows and the share of actuals inside their range."""
    return ranges.groupBy("level").agg(F.count("*").alias("n"), F.avg(F.col("actual").between(F.col("lower"), F.col("upper")).cast("int")).alias("inside"))
