"""Gap fills against a brute-force fill over each group's ordered rows."""

import datetime as dt
import random

import pytest

from hierforecast.operators.clean import fill_nested, fill_series


def _brute_fill(values):
    """Last earlier known value, else first later one, else 0."""
    out, last = [], None
    for v in values:
        last = v if v is not None else last
        out.append(last)
    later = next((v for v in values if v is not None), None)
    return [v if v is not None else (later if later is not None else 0.0) for v in out]


def _panel(seed):
    """A made-up ragged panel: stores with scattered department ids, NULL runs and all-NULL series."""
    rng = random.Random(seed)
    rows = []
    for store in range(1, 4):
        depts = rng.sample(range(1, 12), rng.randint(1, 6))
        for dept in depts:
            all_null = rng.random() < 0.2
            for week in range(rng.randint(1, 7)):
                date = dt.date(2021, 1, 1) + dt.timedelta(weeks=week)
                x = None if all_null or rng.random() < 0.4 else round(rng.uniform(-5, 50), 2)
                y = None if rng.random() < 0.5 else float(rng.randint(0, 9))
                rows.append((store, dept, date, x, y))
    return rows


@pytest.mark.parametrize("block", [1, 2, 3, 1024])
@pytest.mark.parametrize("seed", [3, 11])
def test_fill_nested_matches_brute_force(spark, seed, block):
    rows = _panel(seed)
    df = spark.createDataFrame(rows, "store long, dept int, date date, x double, y double").repartition(4)
    got = {(r.store, r.dept, r.date): (r.x, r.y)
           for r in fill_nested(df, ("x", "y"), block=block).collect()}
    assert len(got) == len(rows)
    for store in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == store), key=lambda r: (r[1], r[2]))
        fx, fy = _brute_fill([r[3] for r in ordered]), _brute_fill([r[4] for r in ordered])
        for r, ex, ey in zip(ordered, fx, fy):
            assert got[(r[0], r[1], r[2])] == (ex, ey), (r, block)


@pytest.mark.parametrize("seed", [5, 8])
def test_fill_series_matches_brute_force(spark, seed):
    rows = _panel(seed)
    df = spark.createDataFrame(rows, "store long, dept int, date date, x double, y double")
    got = {(r.store, r.dept, r.date): r.x for r in fill_series(df, ("x",)).collect()}
    for key in {(r[0], r[1]) for r in rows}:
        ordered = sorted((r for r in rows if (r[0], r[1]) == key), key=lambda r: r[2])
        for r, ex in zip(ordered, _brute_fill([r[3] for r in ordered])):
            assert got[(r[0], r[1], r[2])] == ex, r
