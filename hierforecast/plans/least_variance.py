"""Jobs that reconcile department, store and chain forecasts by their error variances."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from hierforecast.operators import least_variance as lv
from hierforecast.plans import tables
from hierforecast.session import fresh_dir
from hierforecast.sources.writers import write_table


def _keeper(out: str):
    numbers = count(1)
    return lambda df: write_table(df, f"{out}/stages/{next(numbers)}")


def min_variance_reconcile_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Reconcile forecasts of all levels by least error variance, and write one coherent table.

    Each level's own forecasts are fitted on the weeks before the holdout. One
    row for each level, node and holdout week: level, store, dept, date, actual,
    own_forecast and forecast.
    """
    out = out_dir or fresh_dir(spark, "min_variance")
    train, test = tables.forecast_split(spark, folder)
    nodes, keep = lv.own_forecasts(test, train), _keeper(out)
    own = {level: keep(rows) for level, rows in nodes.test.items()}
    return write_table(lv.reconciled_rows(lv.least_variance_values(own), own), f"{out}/reconciled")


def covariance_reconcile_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The same with errors that move together: their shrunk correlations over the training weeks count, too."""
    out = out_dir or fresh_dir(spark, "covariance")
    train, test = tables.forecast_split(spark, folder)
    nodes, keep = lv.own_forecasts(test, train), _keeper(out)
    own = nodes.test = {level: keep(rows) for level, rows in nodes.test.items()}
    leaves = lv.least_variance_values(lv.correlated_nodes(nodes, keep))
    return write_table(lv.reconciled_rows(leaves, own), f"{out}/reconciled")
