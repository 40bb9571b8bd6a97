"""Least-variance reconciliation of forecasts made separately for departments, stores and the chain.

Every node of the hierarchy has a forecast of its own and an error variance,
both learnt from training weeks. The reconciled series values are those whose
totals deviate least from all of these forecasts, each weighted by its
variance. On a tree that is solved by two sweeps of aggregates and joins. Going up, a
parent's own forecast is averaged with the sum of its children. Going down,
what is left over is shared out in proportion to the children's variances.

Errors that move together are described by one common factor for each training
week and a variance of the node's own. The factors' values in a test week are found from
sums over stores; with them taken out, the same two sweeps finish the job. The
covariance matrix of all nodes is never built.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierforecast.functions.numeric import floor_at
from hierforecast.operators.hierarchy import roll_up
from hierforecast.spec import KEYS, LEVEL_KEYS, RIDGE_ALPHA, RIDGE_MIN_ROWS, TIME

MIN_VARIANCE = 1.0


@dataclass
class Nodes:
    """For each level its test rows (keys, date, actual, f, v), and its training rows' scaled errors (keys, t, z)."""

    test: dict[str, DataFrame]
    errors: dict[str, DataFrame]


def _join(left: DataFrame, right: DataFrame, keys: tuple[str, ...], how: str = "inner") -> DataFrame:
    return left.join(right, list(keys), how) if keys else left.crossJoin(F.broadcast(right))  # one row for the chain


def own_forecasts(test: DataFrame, train: DataFrame, alpha: float = RIDGE_ALPHA, min_rows: int = RIDGE_MIN_ROWS) -> Nodes:
    """Each node's own forecast f, a ridge line over its base forecasts, and the variance v of that line's errors.

    A parent's actuals and base forecasts are sums over its series. Below
    `min_rows` training weeks f is the base forecast and v is 1.
    """
    x, y = F.col("base_forecast"), F.col("actual")
    nodes = Nodes({}, {})
    for level, keys in LEVEL_KEYS.items():
        if level != "dept":
            train, test = (rows.groupBy(*keys, TIME).agg(F.sum("actual").alias("actual"), F.sum("base_forecast").alias("base_forecast")) for rows in (train, test))
        stats = train.groupBy(*keys).agg(F.count("*").alias("n"), F.regr_sxy(y, x).alias("sxy"), F.regr_sxx(y, x).alias("sxx"),
                                         F.regr_syy(y, x).alias("syy"), F.regr_avgx(y, x).alias("ax"), F.regr_avgy(y, x).alias("ay"))
        slope = F.col("sxy") / (F.col("sxx") + alpha)
        squares = (F.col("syy") - 2 * slope * F.col("sxy") + slope * slope * F.col("sxx")) / F.col("n")
        fits = stats.where(F.col("n") >= min_rows).select(*keys, slope.alias("slope"), (F.col("ay") - slope * F.col("ax")).alias("intercept"),
                                                         F.greatest(squares, F.lit(MIN_VARIANCE)).alias("v"))
        line = F.col("intercept") + F.col("slope") * x
        known = test.join(fits, list(keys), "left") if keys else test.join(F.broadcast(fits), F.lit(True), "left")
        nodes.test[level] = known.select(*keys, TIME, "actual", F.coalesce(line, x).alias("f"), F.coalesce("v", F.lit(MIN_VARIANCE)).alias("v"))
        nodes.errors[level] = _join(train, fits, keys).select(*keys, TIME, ((y - line) / F.sqrt("v")).alias("z"))
    return nodes


def _up(nodes: dict[str, DataFrame], values: list[str]) -> tuple[DataFrame, DataFrame]:
    """Stores and chain with, for each of `values`, its children's sum (kids_), how far the own value is off (off_), and the average of both (mean_)."""

    def average(own: DataFrame, kids: DataFrame, by: list[str]) -> DataFrame:
        kids = kids.select(*by, F.col("v").alias("kids_v"), *[F.col(c).alias(f"kids_{c}") for c in values])
        share = F.col("kids_v") / (F.col("v") + F.col("kids_v"))
        off = {c: F.col(c) - F.col(f"kids_{c}") for c in values}
        return own.join(kids, by).select(
            *by, "actual", "kids_v", (1 / (F.col("v") + F.col("kids_v"))).alias("precision"), (F.col("v") * share).alias("mean_v"), *values,
            *[F.col(f"kids_{c}") for c in values], *[off[c].alias(f"off_{c}") for c in values],
            *[(F.col(f"kids_{c}") + share * off[c]).alias(f"mean_{c}") for c in values])

    total = [F.sum(c).alias(c) for c in ("v", *values)]
    stores = average(nodes["store"], nodes["dept"].groupBy("store", TIME).agg(*total), ["store", TIME])
    means = stores.select(TIME, F.col("mean_v").alias("v"), *[F.col(f"mean_{c}").alias(c) for c in values])
    return stores, average(nodes["chain"], means.groupBy(TIME).agg(*total), [TIME])


def least_variance_values(nodes: dict[str, DataFrame]) -> DataFrame:
    """The leaf rows of `nodes` with x, the values whose totals deviate least from every node's f, weighted by 1 / v."""
    stores, chain = _up(nodes, ["f"])
    left_over = chain.select(TIME, (F.col("off_f") * F.col("precision")).alias("left_over"))
    # One row for each test week.
    stores = stores.join(F.broadcast(left_over), TIME)
    moved = (F.col("mean_f") + F.col("mean_v") * F.col("left_over") - F.col("kids_f")) / F.col("kids_v")
    return (nodes["dept"].join(stores.select("store", TIME, moved.alias("moved")), ["store", TIME])
            .withColumn("x", F.col("f") + F.col("v") * F.col("moved")).drop("moved"))


def reconciled_rows(leaves: DataFrame, nodes: dict[str, DataFrame]) -> DataFrame:
    """Every level's rows: the leaf values floored at 0, their sums, and the nodes' own forecasts."""
    rows = roll_up(leaves.withColumn("forecast", floor_at("x")), {"actual": F.sum("actual"), "forecast": F.sum("forecast")})
    own = [nodes[level].select(F.lit(level).alias("level"), *[F.col(k) if k in keys else F.lit(None).cast(leaves.schema[k].dataType).alias(k) for k in KEYS],
                               TIME, F.col("f").alias("own_forecast")) for level, keys in LEVEL_KEYS.items()]
    same = [rows[k].eqNullSafe(F.col(f"o.{k}")) for k in ("level", *KEYS, TIME)]
    own = own[0].unionByName(own[1]).unionByName(own[2]).alias("o")
    return rows.join(own, same).select(*[rows[k] for k in ("level", *KEYS, TIME)], "actual", "own_forecast", "forecast")


def _sum_products(columns: list[str], by: list[str]):
    """Sums of products of all pairs of `columns`, weighted by w, for each value of `by`; partial sums of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            h = np.column_stack([batch[c].to_numpy() for c in columns])
            keys = list(zip(*(batch[c].to_pylist() for c in by), strict=True)) if by else [()] * len(h)
            places: dict[tuple, list[int]] = {}
            for i, key in enumerate(keys):
                places.setdefault(key, []).append(i)
            for key, rows in places.items():
                part = (h[rows] * batch["w"].to_numpy()[rows, None]).T @ h[rows]
                sums[key] = sums.get(key, 0) + part
        for key, total in sums.items():
            i, j = (a.ravel() for a in np.indices(total.shape))
            yield pa.RecordBatch.from_pydict({**{c: pa.array([k] * len(i), batch.schema.field(c).type) for c, k in zip(by, key, strict=True)},
                                              "i": i, "j": j, "s": total.ravel()})

    return run


def _products(rows: DataFrame, columns: list[str], by: list[str]) -> dict[tuple, np.ndarray]:
    """The summed products as matrices by key; one small matrix for each key reaches the driver."""
    kinds = "".join(f"{c} {rows.schema[c].dataType.simpleString()}, " for c in by)
    parts = rows.select(*by, "w", *columns).mapInArrow(_sum_products(columns, by), f"{kinds}i long, j long, s double")
    out: dict[tuple, np.ndarray] = {}
    for r in parts.groupBy(*by, "i", "j").agg(F.sum("s").alias("s")).collect():
        out.setdefault(tuple(r[c] for c in by), np.zeros((len(columns),) * 2))[r["i"], r["j"]] = r["s"]
    return out


def shrinkage(gram: np.ndarray, own: np.ndarray, fourth: float) -> float:
    """How far correlations are drawn towards zero: their summed sampling variance by their summed squares, 1 at most.

    gram: summed products of the nodes' scaled errors for all pairs of weeks.
    own: for each node its mean square is summed up here, squared. fourth: the
    sum of all fourth powers. Both take out the pairs of a node with itself.
    """
    weeks = len(gram)
    squares = (gram ** 2).sum() / weeks ** 2 - own
    spread = (np.diag(gram) ** 2).sum() - fourth - weeks * squares
    return 1.0 if weeks < 2 or squares <= 0 else float(min(1.0, spread / (weeks * (weeks - 1)) / squares))


def correlated_nodes(nodes: Nodes, keep) -> dict[str, DataFrame]:
    """Test rows of all levels with the common part of their errors taken out of f, and only their own variance left in v.

    keep: writes a frame and reads it back.
    """
    weeks = sorted(r[TIME] for r in nodes.errors["chain"].union(nodes.errors["dept"].select(TIME, "z")).select(TIME).distinct().collect())
    if not weeks:
        return nodes.test
    factors = [f"u{t}" for t in range(len(weeks))]
    size = F.lit(float(len(weeks)))
    # One row for each node: its scaled error in every training week, 0 where it has none.
    wide = {level: keep(nodes.errors[level].groupBy(*keys).agg(*[F.coalesce(F.sum(F.when(F.col(TIME) == w, F.col("z"))), F.lit(0.0)).alias(u) for w, u in zip(weeks, factors)]))
            for level, keys in LEVEL_KEYS.items()}
    flat = wide["dept"].select(factors).unionByName(wide["store"].select(factors)).unionByName(wide["chain"].select(factors))
    total = lambda power: sum((F.col(u) ** power for u in factors), F.lit(0.0))
    gram = _products(flat.withColumn("w", F.lit(1.0)), factors, []).get((), np.zeros((len(weeks),) * 2))
    own, fourth = flat.agg(F.sum((total(2) / size) ** 2), F.sum(total(4))).first()
    shrink = shrinkage(gram, own or 0.0, fourth or 0.0)

    rows = {}
    for level, keys in LEVEL_KEYS.items():
        test = nodes.test[level]
        known = test.join(wide[level], list(keys), "left") if keys else test.join(F.broadcast(wide[level]), F.lit(True), "left")
        scale = F.sqrt(F.col("v") * (1 - shrink) / size)
        left = F.greatest(1 - (1 - shrink) * F.coalesce(total(2), F.lit(0.0)) / size, F.lit(1e-12))
        rows[level] = keep(known.select(*keys, TIME, "actual", "f", (F.col("v") * left).alias("v"), *[F.coalesce(F.col(u) * scale, F.lit(0.0)).alias(u) for u in factors]))
    stores, chain = _up(rows, ["f", *factors])
    off = [f"off_{c}" for c in ("f", *factors)]
    sums = _products(stores.select(TIME, F.col("precision").alias("w"), *off).unionByName(chain.select(TIME, F.col("precision").alias("w"), *off)), off, [TIME])
    values = [(*key, *np.linalg.solve(s[1:, 1:] + np.eye(len(weeks)), s[1:, 0]).tolist()) for key, s in sums.items()]
    schema = f"{TIME} date, " + ", ".join(f"g{t} double" for t in range(len(weeks)))
    found = F.broadcast(nodes.test["chain"].sparkSession.createDataFrame(values, schema))  # one row for each test week
    common: Column = sum((F.col(u) * F.col(f"g{t}") for t, u in enumerate(factors)), F.lit(0.0))
    return {level: keep(rows[level].join(found, TIME).select(*keys, TIME, "actual", (F.col("f") - common).alias("f"), "v")) for level, keys in LEVEL_KEYS.items()}
