"""Forecast scores held as streaming state: late rows, corrections and restarts."""

import datetime as dt
import os

import pytest

from hierforecast.plans.streams import FORECAST_MONITOR_STREAM_SQL, forecast_monitor_stream
from hierforecast.sources.schemas import SALES_FEED
from tests.oracle import compare

DAY = dt.date(2021, 3, 5)
EARLY, LATER, LAST = (dt.datetime(2021, 3, d, 12) for d in (8, 15, 22))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_equals_scores_of_the_whole_table(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    compare(forecast_monitor_stream(spark, folder), folder, FORECAST_MONITOR_STREAM_SQL)


def test_corrections_late_rows_and_restart(spark, scratch):
    folder, out = f"{scratch}/tables", f"{scratch}/out"
    forecasts = [(1, 1, DAY, 0.0, 10.0), (1, 2, DAY, 0.0, 20.0), (2, 1, DAY, 0.0, 5.0)]
    spark.createDataFrame(forecasts, "store long, dept int, date date, actual double, base_forecast double").write.parquet(f"{folder}/forecast_panel.parquet")
    os.makedirs(f"{folder}/weekly_sales.parquet")
    # Feed rows made up for the test, one delivery after another, with the scores they lead to.
    deliveries = [
        ([(1, 1, DAY, 12.0, False, LATER), (1, 1, DAY, 12.0, False, LATER), (9, 9, DAY, 1.0, False, LATER)], (1, 12.0, 10.0, 2.0)),
        ([(1, 1, DAY, 99.0, False, EARLY)], (1, 12.0, 10.0, 2.0)),  # late and outdated
        ([(1, 2, DAY, 26.0, False, EARLY)], (2, 38.0, 30.0, 4.0)),
        ([(1, 1, DAY, 10.0, False, LAST)], (2, 36.0, 30.0, 3.0)),  # a correction
        ([(1, 1, DAY, None, False, dt.datetime(2021, 4, 1))], (1, 26.0, 20.0, 6.0)),
    ]
    for rows, expected in deliveries:
        spark.createDataFrame(rows, SALES_FEED).coalesce(1).write.mode("append").parquet(f"{folder}/weekly_sales.parquet")
        for _ in range(2):  # a restart with nothing new changes nothing
            found = {r["store"]: tuple(r)[2:] for r in forecast_monitor_stream(spark, folder, out).collect()}
            assert found == {1: (2, *expected), 2: (1, 0, None, None, None)}
