"""Accuracy, error pairing and the Diebold-Mariano test under a Newey-West variance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hierforecast.functions.numeric import round_half_even
from hierforecast.functions.stats import normal_two_sided_p
from hierforecast.operators.ordering import global_row_index
from hierforecast.spec import BASE_METHOD, KEYS, LRV_FLOOR, SIGNIFICANCE_ALPHA, TIME

def _error() -> Column:
    return F.col("actual") - F.col("forecast")


def rmse_expr(err: Column | None = None) -> Column:
    """Root of the mean squared error (actual - forecast by default), pooled and unweighted."""
    err = _error() if err is None else err
    return F.sqrt(F.avg(err * err))


def mape_expr(err: Column | None = None, actual: Column | None = None) -> Column:
    """100 x mean |err / actual| over rows with actual != 0; NULL when there are none."""
    err = _error() if err is None else err
    actual = F.col("actual") if actual is None else actual
    return F.lit(100.0) * F.avg(F.when(actual != 0, F.abs(err / actual)))


def error_metrics(df: DataFrame, by: list[str]) -> DataFrame:
    """Rows, RMSE, rows with a non-zero actual and MAPE per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), rmse_expr().alias("rmse"),
        F.count(F.when(F.col("actual") != 0, 1)).alias("n_used"), mape_expr().alias("mape_pct"))


def accuracy_table(reconciled: DataFrame, base_leaf: DataFrame | None = None,
                   rmse_decimals: int = 0, mape_decimals: int = 1) -> DataFrame:
    """RMSE and MAPE per method and level, rounded half to even, plus the raw model's leaf row.

    `base_leaf` has (actual, forecast) of the unreconciled model on test rows;
    by default it is bottom-up's leaf rows, which are the base forecasts.
    """
    if base_leaf is None:
        base_leaf = reconciled.where((F.col("method") == "bottom_up") & (F.col("level") == "dept"))
    base = base_leaf.select(F.lit(BASE_METHOD).alias("method"), F.lit("dept").alias("level"),
                            "actual", "forecast")
    rows = reconciled.select("method", "level", "actual", "forecast").unionByName(base)
    m = error_metrics(rows, ["method", "level"])
    return m.select("method", "level",
                    round_half_even(F.col("rmse"), rmse_decimals).alias("rmse"),
                    round_half_even(F.col("mape_pct"), mape_decimals).alias("mape_pct"))


def pair_errors(reconciled: DataFrame, baseline: str = "bottom_up",
                methods: tuple[str, ...] = ("top_down", "mint", "erm")) -> DataFrame:
    """Leaf errors of the baseline and each method, matched by (store, dept, date).

    One conditional aggregate per key lines up every method at once, with a
    single shuffle, instead of one join per method.
    """
    leaves = reconciled.where((F.col("level") == "dept")
                              & F.col("method").isin(baseline, *methods))
    err = F.col("actual") - F.col("forecast")
    wide = leaves.groupBy(*KEYS, TIME).agg(
        *[F.max(F.when(F.col("method") == m, err)).alias(f"__e_{m}") for m in (baseline, *methods)],
        *[F.max(F.when(F.col("method") == m, F.lit(1))).alias(f"__has_{m}")
          for m in (baseline, *methods)])
    parts = [wide.where(F.col(f"__has_{baseline}").isNotNull() & F.col(f"__has_{m}").isNotNull())
                 .select(F.lit(m).alias("method"), *KEYS, TIME,
                         F.col(f"__e_{baseline}").alias("baseline_error"),
                         F.col(f"__e_{m}").alias("method_error"))
             for m in methods]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def errors_side_by_side(wide: DataFrame, baseline: str = "bottom_up",
                        methods: tuple[str, ...] = ("top_down", "mint", "erm")) -> DataFrame:
    """The same pairs from rows that hold every method's forecast in a column of its own, without any shuffle."""
    error = lambda m: F.col("actual") - F.col(m)
    rows = wide.select(*KEYS, TIME, error(baseline).alias("baseline_error"), *[error(m).alias(m) for m in methods])
    return (rows.unpivot([*KEYS, TIME, "baseline_error"], list(methods), "method", "method_error")
            .select("method", *KEYS, TIME, "baseline_error", "method_error"))


def max_lag_for(n: int) -> int:
    """Newey-West bandwidth floor(n^(1/3)) in double precision (n = 1000 gives 9)."""
    return int(n ** (1.0 / 3.0))


def _block_products(q_by_method: dict):
    """Per block and lag l the sum over own rows t of c_t * c_(t-l).

    The block holds its own rows plus copies of the previous block's last q
    rows, so every lag within reach is present.
    """
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        method = pdf["method"].iloc[0]
        pdf = pdf.sort_values("i", kind="stable")
        x = pdf["c"].to_numpy(dtype=np.float64)
        own = ~pdf["is_copy"].to_numpy()
        start = int(np.argmax(own)) if own.any() else len(x)
        lags = range(q_by_method[method] + 1)
        sums = [float(np.dot(x[lo:], x[lo - lag:len(x) - lag])) if (lo := max(start, lag)) < len(x) else 0.0 for lag in lags]
        return pd.DataFrame({"method": method, "lag": list(lags), "s": sums})
    return fn


def lagged_products(pairs: DataFrame, block_rows: int = 65536, max_lag: int | None = None) -> DataFrame:
    """Summed products of d = baseline_error^2 - method_error^2, centred, with itself `lag` rows before.

    d is one sequence per method in (store, dept, date) order; lags cross
    series by design. Positions come from a distributed global index; the
    sequence is cut into blocks of `block_rows` rows, each block also gets
    the previous block's last q values, and each block's lagged products are
    summed in one vectorised task. Only per-method scalars reach the driver.
    `max_lag` is the number of lags q, by default the cube root of n.
    Returns method, n, max_lag, mean_d, lag (0 to q) and s.
    """
    d = (F.col("baseline_error") * F.col("baseline_error")
         - F.col("method_error") * F.col("method_error"))
    seq = pairs.select("method", *KEYS, TIME, d.alias("d"))
    summary = {r["method"]: (r["n"], r["mean_d"]) for r in
               seq.groupBy("method").agg(F.count(F.lit(1)).alias("n"), F.avg("d").alias("mean_d")).collect()}
    spark = pairs.sparkSession
    if not summary:
        return spark.createDataFrame([], "method string, n long, max_lag int, mean_d double, lag int, s double")
    q_by = {m: max_lag_for(n) if max_lag is None else max_lag for m, (n, _) in summary.items()}
    block = max(block_rows, max(q_by.values()) + 1)

    meta = F.broadcast(spark.createDataFrame([(m, int(n), int(q_by[m]), float(mean)) for m, (n, mean) in summary.items()],
                                             "method string, n long, max_lag int, mean_d double"))
    indexed = global_row_index(seq, ["method", *KEYS, TIME], "g")
    starts = indexed.groupBy("method").agg(F.min("g").alias("g0"))
    centred = (indexed.join(F.broadcast(starts), "method").join(meta, "method")
                      .select("method", "max_lag", (F.col("g") - F.col("g0")).alias("i"),
                              (F.col("d") - F.col("mean_d")).alias("c")))
    number = F.floor(F.col("i") / block)
    own = centred.select("method", "i", "c", number.cast("long").alias("block"), F.lit(False).alias("is_copy"))
    copies = (centred.where((F.col("i") % block) >= F.lit(block) - F.col("max_lag"))
                     .select("method", "i", "c", (number + 1).cast("long").alias("block"), F.lit(True).alias("is_copy")))
    sums = (own.unionByName(copies).groupBy("method", "block")
               .applyInPandas(_block_products(q_by), "method string, lag int, s double")
               .groupBy("method", "lag").agg(F.sum("s").alias("s")))
    return sums.join(meta, "method").select("method", "n", "max_lag", "mean_d", "lag", "s")


def newey_west(products: DataFrame, by: tuple[str, ...] = ("method", "n", "max_lag", "mean_d")) -> DataFrame:
    """Variance of each sequence from its lagged products; lag l weighs 2 (1 - l / (max_lag + 1)) / (n - l)."""
    lag, n = F.col("lag"), F.col("n")
    own = F.when(lag == 0, F.col("s") / n).otherwise(0.0)
    cross = F.when((lag > 0) & (lag < n), 2.0 * (1.0 - lag / (F.col("max_lag") + 1.0)) / F.when(lag < n, n - lag) * F.col("s")).otherwise(0.0)
    return products.groupBy(*by).agg(F.sum(own).alias("gamma0"), F.greatest(F.sum(own) + F.sum(cross), F.lit(LRV_FLOOR)).alias("lrv"))


def long_run_variance(pairs: DataFrame, block_rows: int = 65536, max_lag: int | None = None) -> DataFrame:
    """Newey-West variance of d = baseline_error^2 - method_error^2 per method: method, n, max_lag, mean_d, gamma0, lrv."""
    return newey_west(lagged_products(pairs, block_rows, max_lag))


def dm_test(pairs: DataFrame, baseline: str = "bottom_up",
            alpha: float = SIGNIFICANCE_ALPHA, max_lag: int | None = None) -> DataFrame:
    """Diebold-Mariano statistic, two-sided normal p-value and verdict per method.

    dm_stat = mean(d) / sqrt(lrv / n), d = baseline_error^2 - method_error^2, so a
    positive statistic means the method has smaller squared errors. The verdict
    is 'better' or 'worse' by the sign when p < alpha, else 'not_significant'.
    """
    out = dm_verdicts(long_run_variance(pairs, max_lag=max_lag), alpha)
    return out.select(F.lit(baseline).alias("baseline"), "method", "n", "max_lag", "dm_stat", "p_value", "verdict")


def dm_verdicts(lrv: DataFrame, alpha: float = SIGNIFICANCE_ALPHA) -> DataFrame:
    """Rows with mean_d, lrv and n, with dm_stat, p_value and verdict added."""
    out = lrv.withColumn("dm_stat", F.col("mean_d") / F.sqrt(F.col("lrv") / F.col("n")))
    out = out.withColumn("p_value", normal_two_sided_p(F.col("dm_stat")))
    verdict = (F.when((F.col("p_value") < alpha) & (F.col("dm_stat") > 0), F.lit("better"))
                .when((F.col("p_value") < alpha) & (F.col("dm_stat") < 0), F.lit("worse"))
                .otherwise(F.lit("not_significant")))
    return out.withColumn("verdict", verdict)


def top_k_series_by_rmse(leaf: DataFrame, k: int = 10) -> DataFrame:
    """The k series with the largest RMSE, rank 1 the largest; ties by store, then dept.

    A distributed top-k: each task keeps its best k and only those are merged.
    """
    per_series = leaf.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), rmse_expr().alias("rmse"))
    order = [F.col("rmse").desc(), F.col("store").asc(), F.col("dept").asc()]
    top = per_series.orderBy(*order).limit(k)
    # The window runs over the k kept rows only.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "store", "dept", "n", "rmse")
