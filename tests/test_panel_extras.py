"""Sorted files, weeks matched across gaps, markdown effects and the inventory played through."""

import datetime as dt
import glob

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hierforecast.operators.last_year import same_week_last_year
from hierforecast.operators.response import DRIVERS, driver_effects
from hierforecast.operators.simulation import simulate_inventory
from hierforecast.plans import studies
from hierforecast.plans.reconciliation import reconciled_table, safety_stock


def test_moved_holidays_and_absent_weeks(spark):
    day = lambda text: dt.date.fromisoformat(text)
    sales = [("2020-04-10", 7.0), ("2020-04-17", 1.0), ("2020-05-01", None), ("2020-05-08", 3.0), ("2021-04-02", 9.0), ("2021-04-16", 2.0), ("2021-05-07", 4.0)]
    holidays = [("2020-04-10", "Easter "), ("2021-04-02", "EASTER"), ("2021-04-02", "easter"), ("2021-04-02", "Local")]
    found = same_week_last_year(spark.createDataFrame([(1, 1, day(d), s) for d, s in sales], "store long, dept int, date date, weekly_sales double"),
                                spark.createDataFrame([(day(d), n) for d, n in holidays], "holiday_date date, holiday_name string"))
    got = {str(r["date"]): (str(r["match_date"]), r["match_sales"]) for r in found.collect()}
    none = ("None", None)
    assert got == {"2020-04-10": none, "2020-04-17": none, "2020-05-01": none, "2020-05-08": none, "2021-04-02": ("2020-04-10", 7.0),
                   "2021-04-16": ("2020-04-17", 1.0), "2021-05-07": ("2020-05-08", 3.0)}


def test_planted_effects_are_found_and_few_data_lean_on_the_chain(spark):
    rng = np.random.default_rng(3)
    effects = {1: np.array([0.3, 0.1, 0.0, -0.1, 0.2, 0.5]), 2: np.array([0.1, 0.4, 0.2, 0.0, 0.0, 0.1]), 3: np.array([0.9] * 6)}
    rows = []
    for dept, weeks in ((1, 4000), (2, 4000), (3, 12)):
        x = rng.random((weeks, 6)) * (rng.random((weeks, 6)) < 0.5)
        y = 1 + x @ effects[dept]
        rows += [(i % 4 if weeks > 100 else 0, dept, float(1000 * v), *map(float, r)) for i, (v, r) in enumerate(zip(y, x, strict=True))]
    columns = ["store", "dept", "weekly_sales", *DRIVERS]
    frame = pd.DataFrame(rows, columns=columns)
    found = driver_effects(spark.createDataFrame(frame)).toPandas()
    # The same minimum from stacked rows in numpy.
    series = frame.groupby(["store", "dept"])
    y = frame["weekly_sales"] / series["weekly_sales"].transform("mean").clip(lower=1)
    y -= y.groupby([frame["store"], frame["dept"]]).transform("mean")
    x = frame[list(DRIVERS)] - series[list(DRIVERS)].transform("mean")
    solve = lambda w: np.linalg.lstsq(x.to_numpy() * np.sqrt(w)[:, None], y.to_numpy() * np.sqrt(w), rcond=None)[0]
    for dept in (1, 2, 3):
        got = found[found["dept"] == dept].set_index("driver").loc[list(DRIVERS)]
        assert np.allclose(got["effect"], solve((frame["dept"] == dept).to_numpy() + 100 / len(frame)))
        assert np.allclose(got["chain_effect"], solve(np.ones(len(frame))))
        assert got["n"].tolist() == [(frame["dept"] == dept).sum()] * 6
        assert got["n_active"].tolist() == (frame.loc[frame["dept"] == dept, list(DRIVERS)] != 0).sum().tolist()
    flat = driver_effects(spark.createDataFrame(frame.assign(markdown1=0.0))).where(F.col("effect").isNotNull())
    assert flat.count() == 0


def test_inventory_equals_a_plain_loop(spark, sf0001, scratch):
    found = {(r["method"], r["store"], r["dept"]): r for r in studies.inventory_simulation_job(spark, sf0001, scratch).collect()}
    stock_by = {(r["store"], r["dept"]): r["safety_stock"] or 0 for r in safety_stock(spark, sf0001).collect()}
    rows = reconciled_table(spark, sf0001).where("level = 'dept'").toPandas().sort_values("date")
    groups = rows.groupby(["method", "store", "dept"])
    assert len(found) == groups.ngroups
    for key, weeks in groups:
        safe, forecasts = stock_by[key[1:]], weeks["forecast"].clip(lower=0).tolist()
        stock, orders, lost, held = forecasts[0] + safe, {1: forecasts[0]}, 0, 0
        for i, (actual, f) in enumerate(zip(weeks["actual"].clip(lower=0), forecasts, strict=True)):
            stock += orders.pop(i, 0)
            orders[i + 2] = max(3 * f + safe - stock - sum(orders.values()), 0)
            lost += max(actual - stock, 0)
            stock = max(stock - actual, 0)
            held += stock
        got = found[key]
        assert (got["lost_sales"], got["holding_cost"], got["total_cost"]) == pytest.approx((lost, 0.25 * held, 0.25 * held + 1.5 * lost))
    assert spark.read.parquet(f"{scratch}/totals").count() == 4


def test_a_series_without_forecasts_orders_nothing(spark):
    rows = [("m", 1, 1, dt.date(2021, 1, 1 + 7 * i), 5.0, -3.0) for i in range(3)]
    found = simulate_inventory(spark.createDataFrame(rows, "method string, store long, dept int, date date, actual double, forecast double")).first()
    assert (found["demand"], found["lost_sales"], found["holding_cost"]) == (15.0, 15.0, 0.0)
