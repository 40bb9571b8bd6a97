"""How sales respond to markdowns, by department, leaning on the whole chain where a department has few data.

Least squares need only sums of squares and products. They are gathered once for each
series, centred on its means, and added up by department and for the chain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierforecast.functions.numeric import nan_to_null
from hierforecast.spec import KEYS, MARKDOWNS, TIME

DRIVERS = (*MARKDOWNS, "holiday")
# How much the chain's mean squared error weighs beside a department's summed squares.
CHAIN_WEIGHT = 100.0


def driver_rows(sales: DataFrame, covariates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Sales that aren't NULL with their drivers: markdowns in thousands of dollars (0 where there are none) and 1 in holiday weeks."""
    markdowns = covariates.groupBy("store", TIME).agg(*[F.max(nan_to_null(m)).alias(m) for m in MARKDOWNS])
    dates = holidays.select(F.col("holiday_date").alias(TIME), F.lit(1.0).alias("holiday")).distinct()
    rows = sales.where(F.col("weekly_sales").isNotNull()).join(markdowns, ["store", TIME], "left").join(F.broadcast(dates), TIME, "left")
    zero = lambda c, unit: (F.coalesce(c, F.lit(0.0)) / unit).alias(c)
    return rows.select(*KEYS, "weekly_sales", *[zero(m, 1000.0) for m in MARKDOWNS], zero("holiday", 1.0))


def _solve(total: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The solution, or NaN where it isn't the only one."""
    size = np.sqrt(np.diag(total))
    if (size <= 0).any():
        return np.full(len(target), np.nan)
    scaled = total / np.outer(size, size)
    if np.linalg.eigvalsh(scaled)[0] < 1e-10:
        return np.full(len(target), np.nan)
    return np.linalg.solve(scaled, target / size) / size


def driver_effects(rows: DataFrame, drivers: tuple[str, ...] = DRIVERS, chain_weight: float = CHAIN_WEIGHT) -> DataFrame:
    """Effects of `drivers` on relative sales: dept, driver, effect, chain_effect, n, n_active.

    Sales are relative to their series' mean (1 at least), and sales and drivers are
    centred on it. A department's effects minimise its own squared errors plus
    `chain_weight` times the mean squared error of all rows; chain_effect minimises that
    mean alone. Effects are NULL where no single answer is best.
    """
    schema = f"dept {rows.schema['dept'].dataType.simpleString()}, driver string, effect double, chain_effect double, n long, n_active long"
    names = [*drivers, "y"]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    level = rows.groupBy(*KEYS).agg(F.greatest(F.avg("weekly_sales"), F.lit(1.0)).alias("level"))
    scaled = rows.join(level, list(KEYS)).withColumn("y", F.col("weekly_sales") / F.col("level"))
    product: list[Column] = [(F.covar_pop(names[i], names[j]) * F.count("*")).alias(f"p{k}") for k, (i, j) in enumerate(pairs)]
    active = [F.count(F.when(F.col(d) != 0, 1)).alias(f"active_{d}") for d in drivers]
    series = scaled.groupBy(*KEYS).agg(F.count("*").alias("n"), *product, *active)
    sums = [F.sum(c).alias(c) for c in series.columns if c not in KEYS]
    depts = series.groupBy("dept").agg(*sums).checkpoint()
    chain = depts.agg(*[F.sum(c).alias(c) for c in series.columns if c not in KEYS]).first()
    if not chain["n"]:
        return rows.sparkSession.createDataFrame([], schema)

    def matrix(values) -> np.ndarray:
        out = np.zeros((len(names),) * 2)
        for (i, j), v in zip(pairs, values, strict=True):
            out[i, j] = out[j, i] = v
        return out

    mean = matrix([chain[f"p{k}"] for k in range(len(pairs))]) / chain["n"]
    overall = _solve(mean[:-1, :-1], mean[:-1, -1])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch[f"p{k}"].to_numpy() for k in range(len(pairs))])
            effects = np.array([_solve(m[:-1, :-1], m[:-1, -1]) for m in (matrix(v) + chain_weight * mean for v in values)]).reshape(len(values), len(drivers))
            for k, driver in enumerate(drivers):
                yield pa.RecordBatch.from_pydict({
                    "dept": batch["dept"], "driver": pa.array([driver] * len(values), pa.string()), "effect": pa.array(effects[:, k], from_pandas=True),
                    "chain_effect": pa.array(np.full(len(values), overall[k]), from_pandas=True), "n": batch["n"], "n_active": batch[f"active_{driver}"]})

    return depts.mapInArrow(solve, schema)
