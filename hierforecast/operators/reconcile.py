"""Reconciliation of base forecasts over the chain -> store -> department hierarchy.

Inputs are leaf frames with columns (store, dept, date, actual, base_forecast):
`train` holds in-sample forecasts before the holdout cutoff, `test` the
holdout. Parent forecasts are never modelled; they are sums of leaves.

* bottom_up: the leaf forecast is the base forecast.
* top_down: the week's chain base forecast times the series' share of all
  training actuals, floored at 0.
* mint: the store's weekly base forecast times the series' share of its
  store's training actuals (denominator floored at 1), floored at 0. This is
  a proportional middle-out split; no covariance matrix is used.
* erm: a per-series ridge line from in-sample forecasts to actuals,
  floored at 0; series with fewer than 3 training rows keep the base forecast.

Shares are not renormalised over the series present on a date, so an absent
series' share is lost.

`by` names columns that tell apart several runs in one frame, such as holdouts
of different lengths; each run is reconciled by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierforecast.functions.numeric import floor_at, ratio_or_zero
from hierforecast.operators.hierarchy import roll_up
from hierforecast.spec import KEYS, METHODS, RIDGE_ALPHA, RIDGE_MIN_ROWS, TIME


def series_train_stats(train: DataFrame, alpha: float = RIDGE_ALPHA,
                       min_rows: int = RIDGE_MIN_ROWS, by: tuple[str, ...] = ()) -> DataFrame:
    """One aggregate per series over its training rows: total actuals and ridge line.

    slope = Sxy / (Sxx + alpha) with centred sums, intercept = mean(y) - slope * mean(x),
    for y = actual on x = base_forecast; NULL below `min_rows` rows.
    """
    y, x = F.col("actual"), F.col("base_forecast")
    stats = (train.groupBy(*by, *KEYS)
                  .agg(F.sum(y).alias("train_total"),
                       F.count(F.lit(1)).alias("n"),
                       F.regr_sxy(y, x).alias("__sxy"), F.regr_sxx(y, x).alias("__sxx"),
                       F.regr_avgx(y, x).alias("__avgx"), F.regr_avgy(y, x).alias("__avgy")))
    slope = F.col("__sxy") / (F.col("__sxx") + F.lit(alpha))
    enough = F.col("n") >= min_rows
    return stats.select(
        *by, *KEYS, "train_total", "n",
        F.when(enough, slope).alias("slope"),
        F.when(enough, F.col("__avgy") - slope * F.col("__avgx")).alias("intercept"))


def store_totals(stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Sum of series training totals per store."""
    return stats.groupBy(*by, "store").agg(F.sum("train_total").alias("store_total"))


def shares_of_total(stats: DataFrame) -> DataFrame:
    """share = series training total / all training actuals (0 when that total is 0)."""
    grand = stats.agg(F.sum("train_total").alias("__grand"))
    # One-row aggregate: broadcast by construction.
    return (stats.crossJoin(F.broadcast(grand))
                 .select(*KEYS, "train_total",
                         ratio_or_zero(F.col("train_total"), F.col("__grand")).alias("share")))


def shares_of_parent(stats: DataFrame) -> DataFrame:
    """share = series training total / max(store training total, 1).

    Store totals are an aggregate joined back, not a window over the store,
    so a store with very many series is not sent to one task.
    """
    return (stats.join(store_totals(stats), "store")
                 .select(*KEYS, "train_total", "store_total",
                         (F.col("train_total") / F.greatest(F.col("store_total"), F.lit(1.0))).alias("share")))


def series_shares(stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Both shares and the ridge line per series, from one by-series aggregate."""
    grand = F.broadcast(stats.groupBy(*by).agg(F.sum("train_total").alias("__grand")))
    # One row for each run: broadcast by construction.
    totals = stats.join(store_totals(stats, by), [*by, "store"])
    return ((totals.join(grand, list(by)) if by else totals.crossJoin(grand))
            .select(*by, *KEYS, "slope", "intercept",
                    ratio_or_zero(F.col("train_total"), F.col("__grand")).alias("share_total"),
                    (F.col("train_total") / F.greatest(F.col("store_total"), F.lit(1.0))).alias("share_store")))


def parent_forecasts(test: DataFrame, by: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(chain, store): summed test base forecasts per date and per (store, date)."""
    chain = test.groupBy(*by, TIME).agg(F.sum("base_forecast").alias("chain_base"))
    store = test.groupBy(*by, "store", TIME).agg(F.sum("base_forecast").alias("store_base"))
    return chain, store


def attach_parent_forecast(test: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each test row with the summed base forecast of its chain and of its store that week.

    Parent sums are aggregates joined back by key: a busy week or store is
    reduced on the map side instead of being gathered into one window task.
    The chain side has one row per holdout week, so it is broadcast.
    """
    chain, store = parent_forecasts(test, by)
    return (test.join(F.broadcast(chain), [*by, TIME], "left")
                .join(store, [*by, "store", TIME], "left"))


def attach_shares(test: DataFrame, shares: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each test row with its training shares; 0 for series unseen in training."""
    return (test.join(shares, [*by, *KEYS], "left")
                .withColumns({"share_total": F.coalesce("share_total", F.lit(0.0)),
                              "share_store": F.coalesce("share_store", F.lit(0.0))}))


def reconcile_leaves(test: DataFrame, train: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Test rows with one forecast column per method: bottom_up, top_down, mint, erm."""
    shares = series_shares(series_train_stats(train, by=by), by)
    rows = attach_shares(attach_parent_forecast(test, by), shares, by)
    base = F.col("base_forecast")
    ridge = F.col("intercept") + F.col("slope") * base
    return rows.select(
        *by, *KEYS, TIME, "actual",
        base.alias("bottom_up"),
        floor_at(F.col("chain_base") * F.col("share_total")).alias("top_down"),
        floor_at(F.col("store_base") * F.col("share_store")).alias("mint"),
        F.when(F.col("slope").isNull(), base).otherwise(floor_at(ridge)).alias("erm"))


def leaves_long(wide: DataFrame, methods: tuple[str, ...] = METHODS, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per method and test row: (method, store, dept, date, actual, forecast)."""
    return wide.unpivot([*by, *KEYS, TIME, "actual"], list(methods), "method", "forecast") \
               .select(*by, "method", *KEYS, TIME, "actual", "forecast")


def reconcile_hierarchy(test: DataFrame, train: DataFrame,
                        methods: tuple[str, ...] = METHODS) -> DataFrame:
    """The long, coherent table: method, level, store, dept, date, actual, forecast.

    Store and chain rows are unclipped sums of the method's leaves.
    """
    leaves = leaves_long(reconcile_leaves(test, train), methods)
    return roll_up(leaves, {"actual": F.sum("actual"), "forecast": F.sum("forecast")},
                   by=("method",)).select("method", "level", *KEYS, TIME, "actual", "forecast")


def reconcile_method(test: DataFrame, train: DataFrame, method: str) -> DataFrame:
    """Leaf forecasts of one method: (store, dept, date, actual, forecast)."""
    return reconcile_leaves(test, train).select(*KEYS, TIME, "actual", F.col(method).alias("forecast"))
