"""The boosted-tree forecaster: holdout, forecasts, backtest and the whole run."""

import datetime as dt
import math
import threading

import pyspark.sql.functions as F
import pytest

from hierforecast.operators.split import NotEnoughWeeks, holdout_cutoff
from hierforecast.session import run_together


def test_cutoff_needs_more_weeks_than_the_holdout(spark):
    weeks = [dt.date(2021, 1, 1) + dt.timedelta(weeks=i) for i in range(12)]
    df = spark.createDataFrame([(1, 1, w) for w in weeks], "store long, dept int, date date")
    with pytest.raises(NotEnoughWeeks):
        holdout_cutoff(df)
    more = df.unionByName(spark.createDataFrame([(1, 1, dt.date(2020, 12, 25))], df.schema))
    assert holdout_cutoff(more) == weeks[0]


def test_fits_run_together(spark):
    started = threading.Barrier(3)

    def job(n: int) -> tuple:
        started.wait(timeout=30)  # fails unless all three are running
        return n, spark.range(n).count(), spark.sparkContext.getLocalProperty("run")

    spark.sparkContext.setLocalProperty("run", "a")
    assert run_together(spark, job, (3, 1, 2)) == [(3, 3, "a"), (1, 1, "a"), (2, 2, "a")]
    spark.sparkContext.setLocalProperty("run", None)
