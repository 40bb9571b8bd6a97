"""Newey-West long-run variance against a direct sum over the whole sequence."""

import datetime as dt
import random

import numpy as np
import pytest

from hierforecast.operators.evaluate import long_run_variance, max_lag_for
from hierforecast.spec import LRV_FLOOR


def _pairs(seed):
    """Made-up leaf errors for two methods over a ragged store x dept x week panel."""
    rng = random.Random(seed)
    rows = []
    for method, n_series in (("mint", 23), ("erm", 9)):
        for s in range(n_series):
            store, dept = 1 + s % 4, 1 + s // 4
            for week in range(rng.randint(1, 25)):
                date = dt.date(2022, 1, 7) + dt.timedelta(weeks=week)
                rows.append((method, store, dept, date, rng.gauss(0, 30), rng.gauss(0, 25)))
    return rows


def _direct(rows, method, max_lag=None):
    ordered = sorted((r for r in rows if r[0] == method), key=lambda r: (r[1], r[2], r[3]))
    d = np.array([r[4] ** 2 - r[5] ** 2 for r in ordered])
    n, q = len(d), max_lag_for(len(d)) if max_lag is None else max_lag
    c = d - d.mean()
    gamma0 = float(np.dot(c, c)) / n
    cross = sum(2.0 * (1.0 - lag / (q + 1.0)) * float(np.dot(c[lag:], c[:-lag])) / (n - lag)
                for lag in range(1, q + 1) if lag < n)
    return n, q, gamma0, max(gamma0 + cross, LRV_FLOOR)


@pytest.mark.parametrize("block_rows, max_lag", [(1, None), (4, None), (50, 0), (50, 9), (65536, None)])
def test_long_run_variance_matches_direct_sum(spark, block_rows, max_lag):
    rows = _pairs(17)
    df = spark.createDataFrame(
        rows, "method string, store long, dept int, date date, baseline_error double, method_error double"
    ).repartition(6)
    got = {r.method: r for r in long_run_variance(df, block_rows, max_lag).collect()}
    assert set(got) == {"mint", "erm"}
    for method, r in got.items():
        n, q, gamma0, lrv = _direct(rows, method, max_lag)
        assert (r.n, r.max_lag) == (n, q)
        assert r.gamma0 == pytest.approx(gamma0, rel=1e-9)
        assert r.lrv == pytest.approx(lrv, rel=1e-9)
