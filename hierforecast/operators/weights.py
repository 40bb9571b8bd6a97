"""Combining reconciliation methods with weights that each store learns from its past errors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hierforecast.spec import KEYS, METHODS, TIME


def method_weights(leaves: DataFrame, methods: tuple[str, ...] = METHODS) -> DataFrame:
    """One weight for each store, week and method: store, date and a column for each of `methods`.

    leaves: (store, dept, date, actual) with a forecast column for each method. A week's
    loss is the store's squared error, relative to the worst method's. A
    method's weight is proportional to exp(-its losses in earlier weeks), so a
    week's own sales never change its weights.
    """
    squares = leaves.groupBy("store", TIME).agg(*[F.sum((F.col("actual") - F.col(m)) ** 2).alias(m) for m in methods])
    worst = F.greatest(*[F.col(m) for m in methods])
    # A store's weeks in the holdout are a handful of rows.
    earlier = Window.partitionBy("store").orderBy(TIME).rowsBetween(Window.unboundedPreceding, -1)
    loss = {m: F.coalesce(F.sum(F.when(worst > 0, F.col(m) / worst).otherwise(0.0)).over(earlier), F.lit(0.0)) for m in methods}
    past = squares.select("store", TIME, *[loss[m].alias(m) for m in methods])
    # Losses are taken from the least one, so that not all weights can vanish.
    raw = past.withColumn("least", F.least(*[F.col(m) for m in methods])).select(
        "store", TIME, *[F.exp(F.col("least") - F.col(m)).alias(m) for m in methods])
    total = reduce(lambda a, b: a + b, [F.col(m) for m in methods])
    return raw.withColumn("total", total).select("store", TIME, *[(F.col(m) / F.col("total")).alias(m) for m in methods])


def combine_methods(leaves: DataFrame, weights: DataFrame, methods: tuple[str, ...] = METHODS) -> DataFrame:
    """Leaf rows with the methods' weighted forecast: store, dept, date, actual, forecast."""
    w = weights.select("store", TIME, *[F.col(m).alias(f"w_{m}") for m in methods])
    mixed = reduce(lambda a, b: a + b, [F.col(m) * F.col(f"w_{m}") for m in methods])
    return leaves.join(w, ["store", TIME]).select(*KEYS, TIME, "actual", mixed.alias("forecast"))
