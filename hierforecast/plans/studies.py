"""Studies of the reconciliation methods: other holdout lengths, learnt weights and forecast ranges."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hierforecast.operators import reconcile as rec
from hierforecast.operators.evaluate import mape_expr, rmse_expr
from hierforecast.operators.hierarchy import roll_up
from hierforecast.operators.ranges import coverage, forecast_ranges
from hierforecast.operators.simulation import simulate_inventory
from hierforecast.operators.weights import combine_methods, method_weights
from hierforecast.plans import tables
from hierforecast.plans.reconciliation import RECONCILED_CTE, SHARES_CTE, reconciled_table
from hierforecast.session import fresh_dir
from hierforecast.sources.writers import write_table
from hierforecast.spec import HOLDING_RATE, KEYS, LEAD_TIME_WEEKS, METHODS, SERVICE_Z, STOCKOUT_RATE, TIME

HOLDOUT_LENGTHS = (4, 8, 12, 24)


def holdout_length_study_job(spark: SparkSession, folder: str, out_dir: str | None = None, lengths: tuple[int, ...] = HOLDOUT_LENGTHS,
                             z: float = SERVICE_Z, lead_time: float = LEAD_TIME_WEEKS, holding: float = HOLDING_RATE,
                             stockout: float = STOCKOUT_RATE) -> DataFrame:
    """Reconcile, score and cost the four methods under several holdout lengths (in weeks) at once.

    All lengths share each pass over the forecasts. One row for each length and
    method, unrounded; a length that leaves no training week has none.
    """
    out = out_dir or fresh_dir(spark, "holdout_lengths")
    panel = tables.forecast_panel(spark, folder)
    dates = [r[TIME] for r in panel.select(TIME).distinct().orderBy(F.desc(TIME)).limit(max(lengths) + 1).collect()]
    cutoffs = [F.struct(F.lit(k).alias("k"), F.lit(dates[k - 1]).alias("cutoff")) for k in lengths if k < len(dates)]
    if not cutoffs:
        return spark.createDataFrame([], "holdout_weeks int, method string, dept_rmse double, store_rmse double, chain_rmse double, holding_cost double, stockout_cost double")
    by = ("holdout_weeks",)
    rows = panel.withColumn("run", F.explode(F.array(*cutoffs))).select(*panel.columns, F.col("run.k").alias("holdout_weeks"), F.col("run.cutoff").alias("cutoff"))
    train, test = rows.where(F.col(TIME) < F.col("cutoff")).drop("cutoff"), rows.where(F.col(TIME) >= F.col("cutoff")).drop("cutoff")
    wide = write_table(rec.reconcile_leaves(test, train, by), f"{out}/leaves")
    leaves = rec.leaves_long(wide, by=by)
    keys = [*by, "method"]
    levels = roll_up(leaves, {"actual": F.sum("actual"), "forecast": F.sum("forecast")}, by=tuple(keys))
    error = F.col("actual") - F.col("forecast")
    scores = levels.groupBy(*keys).agg(*[rmse_expr(F.when(F.col("level") == level, error)).alias(f"{level}_rmse") for level in ("dept", "store", "chain")])
    costs = (leaves.groupBy(*keys, *KEYS)
             .agg((holding * z * math.sqrt(lead_time) * F.stddev_samp("actual")).alias("holding"), (stockout * F.avg(F.greatest(error, F.lit(0.0)))).alias("stockout"))
             .groupBy(*keys).agg(F.sum("holding").alias("holding_cost"), F.sum("stockout").alias("stockout_cost")))
    return write_table(scores.join(costs, keys), f"{out}/study")


def _study_sql(weeks: int) -> str:
    """One length's part of the study: the shares and forecasts of a 12-week holdout with another cutoff."""
    methods = " UNION ALL ".join(f"SELECT '{m}' AS method, store, dept, date, actual, {m} AS forecast FROM wide" for m in METHODS)
    return f"""SELECT * FROM (
WITH {SHARES_CTE.replace("LIMIT 12", f"LIMIT {weeks}")},
long AS ({methods}),
stores AS (SELECT method, store, date, sum(actual) - sum(forecast) AS e FROM long GROUP BY method, store, date),
chain AS (SELECT method, date, sum(actual) - sum(forecast) AS e FROM long GROUP BY method, date),
series AS (SELECT method, store, dept, 0.25 * 1.645 * sqrt(2.0) * stddev_samp(actual) AS holding,
                  1.5 * avg(greatest(actual - forecast, 0.0)) AS stockout FROM long GROUP BY method, store, dept)
SELECT {weeks} AS holdout_weeks, method, sqrt(avg((actual - forecast) * (actual - forecast))) AS dept_rmse,
       (SELECT sqrt(avg(e * e)) FROM stores s WHERE s.method = long.method) AS store_rmse,
       (SELECT sqrt(avg(e * e)) FROM chain c WHERE c.method = long.method) AS chain_rmse,
       (SELECT sum(holding) FROM series s WHERE s.method = long.method) AS holding_cost,
       (SELECT sum(stockout) FROM series s WHERE s.method = long.method) AS stockout_cost
FROM long WHERE EXISTS (SELECT 1 FROM train) GROUP BY method)"""


HOLDOUT_LENGTH_STUDY_SQL = "\nUNION ALL\n".join(_study_sql(k) for k in HOLDOUT_LENGTHS)


def adaptive_weights_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Combine the four methods with each store's learnt weights; write the weights and the forecasts of all levels."""
    out = out_dir or fresh_dir(spark, "adaptive_weights")
    train, test = tables.forecast_split(spark, folder)
    leaves = write_table(rec.reconcile_leaves(test, train), f"{out}/leaves")
    weights = write_table(method_weights(leaves), f"{out}/weights")
    rows = roll_up(combine_methods(leaves, weights), {"actual": F.sum("actual"), "forecast": F.sum("forecast")})
    return write_table(rows.select("level", *KEYS, TIME, "actual", "forecast"), f"{out}/combined")


def forecast_ranges_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Give each forecast of every level a 90% range; write the ranges and how many actual sales fall inside them."""
    out = out_dir or fresh_dir(spark, "forecast_ranges")
    train, test = tables.forecast_split(spark, folder)
    ranges = write_table(forecast_ranges(test, train), f"{out}/ranges")
    write_table(coverage(ranges), f"{out}/coverage")
    return ranges


def inventory_simulation_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Play stock and orders through the holdout under each method; write the table per series and each method's totals."""
    out = out_dir or fresh_dir(spark, "inventory_simulation")
    train, test = tables.forecast_split(spark, folder)
    series = write_table(simulate_inventory(rec.leaves_long(rec.reconcile_leaves(test, train))), f"{out}/series")
    write_table(series.groupBy("method").agg(*[F.sum(c).alias(c) for c in ("holding_cost", "stockout_cost", "total_cost")]), f"{out}/totals")
    return series


def method_accuracy_by_store_size(spark: SparkSession, folder: str, band: int = 50_000) -> DataFrame:
    """Accuracy of each method at department and store level by bands of store size (in square feet), also relative to bottom-up."""
    rows = reconciled_table(spark, folder).where(F.col("level") != "chain")
    sizes = tables.stores(spark, folder).select("store", (F.floor(F.col("store_size") / band) * band).cast("int").alias("size_from"))
    scores = (rows.join(sizes, "store", "left").groupBy("method", "level", "size_from")
              .agg(F.count_distinct("store").alias("n_stores"), F.count("*").alias("n"), rmse_expr().alias("rmse"), mape_expr().alias("mape_pct")))
    # One row for each method, level and band.
    baseline = F.max(F.when(F.col("method") == "bottom_up", F.col("rmse"))).over(Window.partitionBy("level", "size_from"))
    return scores.withColumn("rmse_ratio", F.try_divide("rmse", baseline))


METHOD_ACCURACY_BY_STORE_SIZE_SQL = f"""
WITH {RECONCILED_CTE},
sized AS (SELECT r.*, CAST(floor(s.store_size / 50000.0) * 50000 AS INTEGER) AS size_from
          FROM reconciled r LEFT JOIN stores s ON r.store = s.store WHERE level <> 'chain'),
scores AS (SELECT method, level, size_from, count(DISTINCT store) AS n_stores, count(*) AS n,
                  sqrt(avg((actual - forecast) * (actual - forecast))) AS rmse,
                  100.0 * avg(abs((actual - forecast) / actual)) FILTER (WHERE actual <> 0) AS mape_pct
           FROM sized GROUP BY method, level, size_from)
SELECT a.*, a.rmse / nullif(b.rmse, 0) AS rmse_ratio
FROM scores a JOIN scores b ON b.method = 'bottom_up' AND a.level = b.level AND a.size_from IS NOT DISTINCT FROM b.size_from"""
