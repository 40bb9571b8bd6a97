"""The test at every level and lag truncation against a plain loop."""

import math

import numpy as np
import pytest

from hierforecast.plans.evaluation import significance_by_lag
from hierforecast.plans.reconciliation import reconciled_table


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_equals_a_plain_loop(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    found = {(r["level"], r["method"], r["max_lag"]): r for r in significance_by_lag(spark, folder).collect()}
    rows = reconciled_table(spark, folder).toPandas().fillna({"store": -1, "dept": -1}).sort_values(["store", "dept", "date"])
    assert len(found) == 3 * 2 * 5
    for (level, method, q), got in found.items():
        of = lambda m: rows[(rows["level"] == level) & (rows["method"] == m)]
        base, other = of("bottom_up"), of(method)
        d = ((base["actual"] - base["forecast"]).to_numpy() ** 2 - (other["actual"] - other["forecast"]).to_numpy() ** 2)
        n, c = len(d), d - d.mean()
        variance = c @ c / n + sum(2 * (1 - k / (q + 1)) * (c[k:] @ c[:-k]) / (n - k) for k in range(1, q + 1))
        stat = d.mean() / math.sqrt(max(variance, 1e-10) / n)
        assert got["n"] == n and got["dm_stat"] == pytest.approx(stat, rel=1e-6)
        assert got["p_value"] == pytest.approx(math.erfc(abs(stat) / math.sqrt(2)), abs=1e-9)
        assert got["verdict"] == ("not_significant" if got["p_value"] >= 0.05 else "better" if np.sign(stat) > 0 else "worse")
