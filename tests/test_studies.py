"""Holdout lengths against separate runs, weights and ranges against plain loops."""

import math
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hierforecast.plans import studies
from hierforecast.plans.reconciliation import reconciled_table
from hierforecast.spec import METHODS
from tests.oracle import compare


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_holdout_lengths_equal_separate_runs(spark, data_dir, name):
    compare(studies.holdout_length_study_job(spark, f"{data_dir}/{name}"), f"{data_dir}/{name}", studies.HOLDOUT_LENGTH_STUDY_SQL)


def test_a_length_without_training_weeks_has_no_rows(spark, sf0001, scratch):
    found = studies.holdout_length_study_job(spark, sf0001, scratch, lengths=(12, 40)).collect()
    assert {r["holdout_weeks"] for r in found} == {12}
    assert studies.holdout_length_study_job(spark, sf0001, lengths=(100,)).count() == 0


def parents(leaves: pd.DataFrame, columns: list[str]) -> dict:
    """(level, store, dept, date) -> values, for leaf rows and their sums."""
    out = {("dept", r.store, r.dept, r.date): tuple(getattr(r, c) for c in columns) for r in leaves.itertuples()}
    out |= {("store", *k[:1], None, k[1]): tuple(v) for k, v in zip(*split(leaves.groupby(["store", "date"])[columns].sum()), strict=True)}
    return out | {("chain", None, None, k): tuple(v) for k, v in zip(*split(leaves.groupby("date")[columns].sum()), strict=True)}


def split(frame: pd.DataFrame):
    return list(frame.index), frame.to_numpy().tolist()


def assert_rows(found, want: dict, columns: list[str]) -> None:
    got = {(r["level"], r["store"], r["dept"], r["date"]): tuple(r[c] for c in columns) for r in found}
    assert len(found) == len(got) and got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=1e-6), key


def test_weights_follow_earlier_weeks_only(spark, sf0001, scratch):
    found = studies.adaptive_weights_job(spark, sf0001, scratch).collect()
    rows = reconciled_table(spark, sf0001).where(F.col("level") == "dept").toPandas()
    wide = rows.pivot(index=["store", "dept", "date", "actual"], columns="method", values="forecast").reset_index()
    wide["forecast"] = 0.0
    for _, store in wide.groupby("store"):
        past = defaultdict(float)
        for _, week in store.groupby("date"):
            weight = {m: math.exp(-past[m]) for m in METHODS}
            for m in METHODS:
                wide.loc[week.index, "forecast"] += week[m] * weight[m] / sum(weight.values())
            squares = {m: ((week["actual"] - week[m]) ** 2).sum() for m in METHODS}
            for m in METHODS:
                past[m] += squares[m] / max(squares.values()) if max(squares.values()) else 0
    assert_rows(found, parents(wide, ["actual", "forecast"]), ["actual", "forecast"])
    weights = spark.read.parquet(f"{scratch}/weights").toPandas()
    assert weights[list(METHODS)].sum(axis=1).to_numpy() == pytest.approx(1)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ranges_equal_plain_scenarios(spark, data_dir, scratch, name):
    found = studies.forecast_ranges_job(spark, f"{data_dir}/{name}", scratch).collect()
    panel = spark.read.parquet(f"{data_dir}/{name}/forecast_panel.parquet").toPandas()
    dates = sorted(panel["date"].unique())
    train, test = panel[panel["date"] < dates[-12]], panel[panel["date"] >= dates[-12]].copy()
    weeks = dates[:-12]
    fits = {}
    for key, s in train.groupby(["store", "dept"]):
        a, b, m = s["actual"].sum(), s["base_forecast"].sum(), s["actual"].mean()
        if a >= 1 and b >= 1:
            fits[key] = a / b, dict(zip(s["date"], (s["actual"] - a / b * s["base_forecast"]) / m, strict=True))
    series = [fits.get(k, (1, {})) for k in zip(test["store"], test["dept"], strict=True)]
    scaled = [g * f for (g, _), f in zip(series, test["base_forecast"], strict=True)]
    test["forecast"] = [max(f, 0) for f in scaled]
    names = [f"s{i}" for i in range(len(weeks))]
    scenarios = pd.DataFrame([[max(f * (1 + e.get(w, 0)), 0) for w in weeks] for f, (_, e) in zip(scaled, series, strict=True)], columns=names, index=test.index)
    sums = parents(pd.concat([test, scenarios], axis=1), ["actual", "forecast", *names])
    rank = max((len(weeks) + 1) // 20, 1)
    want = {k: (*v[:2], sorted(v[2:])[rank - 1], sorted(v[2:])[-rank]) for k, v in sums.items()}
    assert_rows(found, want, ["actual", "forecast", "lower", "upper"])
    inside = {r["level"]: r["inside"] for r in spark.read.parquet(f"{scratch}/coverage").collect()}
    assert set(inside) == {"dept", "store", "chain"} and inside["dept"] > 0.7
