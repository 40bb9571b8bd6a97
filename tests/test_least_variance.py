"""Reconciliation by variances and covariances against dense matrices."""

import numpy as np
import pandas as pd
import pytest

from hierforecast.plans.least_variance import covariance_reconcile_job, min_variance_reconcile_job


def dense(panel: pd.DataFrame, correlated: bool) -> dict:
    """(level, store, dept, date) -> (actual, own forecast, forecast), by solving each week with all its nodes at once."""
    panel = panel[["store", "dept", "date", "actual", "base_forecast"]]
    frames = [panel.assign(node=list(zip(panel["store"], panel["dept"], strict=True)))]
    frames.append(panel.groupby(["store", "date"])[["actual", "base_forecast"]].sum().reset_index().assign(node=lambda d: [(s, None) for s in d["store"]]))
    frames.append(panel.groupby("date")[["actual", "base_forecast"]].sum().reset_index().assign(node=[(None, None)] * panel["date"].nunique()))
    rows = pd.concat(frames)
    cutoff = sorted(panel["date"].unique())[-12]
    weeks = sorted(d for d in panel["date"].unique() if d < cutoff)
    fits, z = {}, {}
    for node, group in rows[rows["date"] < cutoff].groupby("node", dropna=False):
        z[node] = np.zeros(len(weeks))
        if len(group) >= 3:
            x, y = group["base_forecast"].to_numpy(), group["actual"].to_numpy()
            slope = ((x - x.mean()) * (y - y.mean())).sum() / (((x - x.mean()) ** 2).sum() + 1)
            intercept = y.mean() - slope * x.mean()
            error = y - intercept - slope * x
            fits[node] = intercept, slope, max((error ** 2).mean(), 1)
            z[node][[weeks.index(d) for d in group["date"]]] = error / np.sqrt(fits[node][2])
    nodes = sorted({*rows["node"]}, key=str)
    number = {n: i for i, n in enumerate(nodes)}
    r = np.eye(len(nodes))
    if correlated:
        a = np.array([z.get(n, np.zeros(len(weeks))) for n in nodes])
        t = len(weeks)
        r = a @ a.T / t
        s = ((a ** 2) @ (a ** 2).T - t * r ** 2) / (t * (t - 1))
        other = ~np.eye(len(nodes), dtype=bool)
        r = (1 - min(1, s[other].sum() / (r[other] ** 2).sum())) * r
        np.fill_diagonal(r, 1)
    out = {}
    for date, week in rows[rows["date"] >= cutoff].groupby("date"):
        week = week.reset_index(drop=True)
        leaves = [n for n in week["node"] if n[1] is not None]
        fit = [fits.get(n, (0, 1, 1)) for n in week["node"]]
        f = np.array([a + b * x for (a, b, _), x in zip(fit, week["base_forecast"], strict=True)])
        v = np.array([c for _, _, c in fit])
        totals = np.array([[n in ((s, d), (s, None), (None, None)) for s, d in leaves] for n in week["node"]], float)
        at = [number[n] for n in week["node"]]
        inverse = np.linalg.inv(r[np.ix_(at, at)] * np.sqrt(np.outer(v, v)))
        x = np.maximum(np.linalg.solve(totals.T @ inverse @ totals, totals.T @ inverse @ f), 0)
        for n, actual, own, forecast in zip(week["node"], week["actual"], f, totals @ x, strict=True):
            out["dept" if n[1] is not None else "store" if n[0] is not None else "chain", *n, pd.Timestamp(date)] = actual, own, forecast
    return out


def small_panel(seed: int) -> pd.DataFrame:
    """Three stores and some departments over 20 weeks, with gaps, a series that is new in the last weeks and errors in common."""
    rng = np.random.default_rng(seed)
    dates = pd.date_range("2021-01-01", periods=20, freq="7D")
    rows = []
    for store, depts in ((1, range(5)), (2, range(2)), (3, [7])):
        for dept in depts:
            for week, date in enumerate(dates):
                if rng.random() < 0.15 or (store, dept) == (1, 4) and week < 10:
                    continue
                base = 100 * (dept + 1) + 30 * np.sin(week) + rng.normal(0, 5)
                rows.append((store, dept, date.date(), 1.1 * base + 20 * np.cos(week) + rng.normal(0, 10 * store), base))
    return pd.DataFrame(rows, columns=["store", "dept", "date", "actual", "base_forecast"])


@pytest.mark.parametrize("job,correlated", [(min_variance_reconcile_job, False), (covariance_reconcile_job, True)])
@pytest.mark.parametrize("source", ["small", "smaller", "sf0.001", "odd"])
def test_equals_dense_solution(spark, data_dir, scratch, job, correlated, source):
    if source in ("small", "smaller"):
        panel = small_panel(len(source))
        panel.loc[panel["store"] == 3, "base_forecast"] *= -1  # made up, so that a forecast is floored
        folder = scratch
        spark.createDataFrame(panel, "store long, dept int, date date, actual double, base_forecast double").write.parquet(f"{folder}/forecast_panel.parquet")
    else:
        folder = f"{data_dir}/{source}"
        panel = spark.read.parquet(f"{folder}/forecast_panel.parquet").toPandas()
        if source == "odd":
            stores = sorted(panel["store"].unique())[1:4]  # few enough for dense matrices
            panel = panel[panel["store"].isin(stores)]
            folder = scratch
            spark.createDataFrame(panel, "store long, dept int, date date, actual double, base_forecast double").write.parquet(f"{folder}/forecast_panel.parquet")
    found = job(spark, folder).collect()
    want = dense(panel, correlated)
    got = {(r["level"], r["store"], r["dept"], pd.Timestamp(r["date"])): (r["actual"], r["own_forecast"], r["forecast"]) for r in found}
    assert len(found) == len(got) and got.keys() == want.keys()
    assert np.allclose([got[k] for k in want], [want[k] for k in want], rtol=1e-6, atol=1e-4)
