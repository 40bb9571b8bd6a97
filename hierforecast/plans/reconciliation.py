"""Reconciliation jobs and reports over delivered base forecasts (forecast_panel)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierforecast.operators import reconcile as rec
from hierforecast.operators.evaluate import error_metrics, top_k_series_by_rmse
from hierforecast.operators.hierarchy import roll_up
from hierforecast.operators.inventory import safety_stock as series_safety_stock
from hierforecast.plans import tables
from hierforecast.session import fresh_dir
from hierforecast.sources.writers import write_table
from hierforecast.spec import KEYS, TIME

# Train is date < cutoff, test the rest; the cutoff is the 12th-latest distinct date.
SPLIT_CTE = """cut AS (
    SELECT min(date) AS cutoff
    FROM (SELECT DISTINCT date FROM forecast_panel ORDER BY date DESC LIMIT 12)),
train AS (SELECT f.* FROM forecast_panel f, cut WHERE f.date < cut.cutoff),
test AS (SELECT f.* FROM forecast_panel f, cut WHERE f.date >= cut.cutoff)"""

# Per series: training total, ridge line (alpha 1, at least 3 rows) and both shares.
SHARES_CTE = f"""{SPLIT_CTE},
stats AS (
    SELECT store, dept, sum(actual) AS train_total, count(*) AS n,
           regr_sxy(actual, base_forecast) AS sxy, regr_sxx(actual, base_forecast) AS sxx,
           regr_avgx(actual, base_forecast) AS ax, regr_avgy(actual, base_forecast) AS ay
    FROM train GROUP BY store, dept),
grand AS (SELECT sum(train_total) AS g FROM stats),
store_tot AS (SELECT store, sum(train_total) AS store_total FROM stats GROUP BY store),
shares AS (
    SELECT s.store, s.dept, s.train_total, t.store_total, s.n,
           CASE WHEN g = 0 THEN 0.0 ELSE s.train_total / g END AS share_total,
           s.train_total / greatest(t.store_total, 1.0) AS share_store,
           CASE WHEN s.n >= 3 THEN s.sxy / (s.sxx + 1.0) END AS slope,
           CASE WHEN s.n >= 3 THEN s.ay - s.sxy / (s.sxx + 1.0) * s.ax END AS intercept
    FROM stats s JOIN store_tot t ON s.store = t.store, grand),
chain_base AS (SELECT date, sum(base_forecast) AS chain_base FROM test GROUP BY date),
store_base AS (SELECT store, date, sum(base_forecast) AS store_base FROM test GROUP BY store, date),
wide AS (
    SELECT t.store, t.dept, t.date, t.actual, t.base_forecast AS bottom_up,
           CASE WHEN c.chain_base * coalesce(s.share_total, 0.0) < 0 THEN 0.0
                ELSE c.chain_base * coalesce(s.share_total, 0.0) END AS top_down,
           CASE WHEN b.store_base * coalesce(s.share_store, 0.0) < 0 THEN 0.0
                ELSE b.store_base * coalesce(s.share_store, 0.0) END AS mint,
           CASE WHEN s.slope IS NULL THEN t.base_forecast
                WHEN s.intercept + s.slope * t.base_forecast < 0 THEN 0.0
                ELSE s.intercept + s.slope * t.base_forecast END AS erm
    FROM test t
    JOIN chain_base c ON t.date = c.date
    JOIN store_base b ON t.store = b.store AND t.date = b.date
    LEFT JOIN shares s ON t.store = s.store AND t.dept = s.dept)"""

# The long reconciled table: leaves per method, then store and chain sums.
RECONCILED_CTE = f"""{SHARES_CTE},
leaves AS (
    SELECT 'bottom_up' AS method, store, dept, date, actual, bottom_up AS forecast FROM wide
    UNION ALL SELECT 'top_down', store, dept, date, actual, top_down FROM wide
    UNION ALL SELECT 'mint', store, dept, date, actual, mint FROM wide
    UNION ALL SELECT 'erm', store, dept, date, actual, erm FROM wide),
reconciled AS (
    SELECT method, 'dept' AS level, store, dept, date, actual, forecast FROM leaves
    UNION ALL
    SELECT method, 'store', store, CAST(NULL AS INTEGER), date, sum(actual), sum(forecast)
    FROM leaves GROUP BY method, store, date
    UNION ALL
    SELECT method, 'chain', CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), date, sum(actual), sum(forecast)
    FROM leaves GROUP BY method, date)"""

# Every forecast_panel row rolled up, with forecast = base_forecast.
ALL_WEEKS_HIERARCHY_CTE = """hier AS (
    SELECT 'dept' AS level, store, dept, date, actual, base_forecast AS forecast FROM forecast_panel
    UNION ALL
    SELECT 'store', store, CAST(NULL AS INTEGER), date, sum(actual), sum(base_forecast)
    FROM forecast_panel GROUP BY store, date
    UNION ALL
    SELECT 'chain', CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), date, sum(actual), sum(base_forecast)
    FROM forecast_panel GROUP BY date)"""


def reconciled_table(spark: SparkSession, folder: str) -> DataFrame:
    """The long reconciled table as a lazy plan over forecast_panel."""
    train, test = tables.forecast_split(spark, folder)
    return rec.reconcile_hierarchy(test, train)


def reconcile_hierarchy_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the reconciled table partitioned by method and level; return it as stored."""
    out = out_dir or fresh_dir(spark, "reconciled")
    return write_table(reconciled_table(spark, folder), f"{out}/reconciled",
                       partition_by=("method", "level"))


RECONCILE_HIERARCHY_JOB_SQL = f"WITH {RECONCILED_CTE} SELECT * FROM reconciled"


def aggregate_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered forecast and actual at department, store and chain level."""
    fp = tables.forecast_panel(spark, folder)
    out = roll_up(fp.withColumnRenamed("base_forecast", "forecast"),
                  {"actual": F.sum("actual"), "forecast": F.sum("forecast")})
    return out.select("level", *KEYS, TIME, "actual", "forecast")


AGGREGATE_HIERARCHY_SQL = f"WITH {ALL_WEEKS_HIERARCHY_CTE} SELECT * FROM hier"


def rmse_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled RMSE of the base forecasts per level over all weeks."""
    return error_metrics(aggregate_hierarchy(spark, folder), ["level"]).select("level", "n", "rmse")


RMSE_BY_LEVEL_SQL = f"""
WITH {ALL_WEEKS_HIERARCHY_CTE}
SELECT level, count(*) AS n, sqrt(avg((actual - forecast) * (actual - forecast))) AS rmse
FROM hier GROUP BY level"""


def mape_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """MAPE of the base forecasts per level over rows with a non-zero actual."""
    return error_metrics(aggregate_hierarchy(spark, folder), ["level"]).select("level", "n_used", "mape_pct")


MAPE_BY_LEVEL_SQL = f"""
WITH {ALL_WEEKS_HIERARCHY_CTE}
SELECT level, count(*) FILTER (WHERE actual <> 0) AS n_used,
       100.0 * avg(abs((actual - forecast) / actual)) FILTER (WHERE actual <> 0) AS mape_pct
FROM hier GROUP BY level"""


def _stats(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = tables.forecast_split(spark, folder)
    return rec.series_train_stats(train)


def shares_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' share of all training actuals."""
    return rec.shares_of_total(_stats(spark, folder))


SHARES_OF_TOTAL_SQL = f"WITH {SHARES_CTE} SELECT store, dept, train_total, share_total AS share FROM shares"


def shares_of_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' share of its store's training actuals, denominator floored at 1."""
    return rec.shares_of_parent(_stats(spark, folder))


SHARES_OF_PARENT_SQL = f"""
WITH {SHARES_CTE} SELECT store, dept, train_total, store_total, share_store AS share FROM shares"""


def attach_parent_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each test row with the week's summed chain and store base forecasts."""
    _, test = tables.forecast_split(spark, folder)
    return rec.attach_parent_forecast(test).select(*KEYS, TIME, "base_forecast", "chain_base", "store_base")


ATTACH_PARENT_FORECAST_SQL = f"""
WITH {SHARES_CTE}
SELECT t.store, t.dept, t.date, t.base_forecast, c.chain_base, b.store_base
FROM test t JOIN chain_base c ON t.date = c.date JOIN store_base b ON t.store = b.store AND t.date = b.date"""


def attach_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each test row with its training shares, 0 for series unseen in training."""
    train, test = tables.forecast_split(spark, folder)
    shares = rec.series_shares(rec.series_train_stats(train))
    return rec.attach_shares(test, shares).select(*KEYS, TIME, "share_total", "share_store")


ATTACH_SHARES_SQL = f"""
WITH {SHARES_CTE}
SELECT t.store, t.dept, t.date, coalesce(s.share_total, 0.0) AS share_total,
       coalesce(s.share_store, 0.0) AS share_store
FROM test t LEFT JOIN shares s ON t.store = s.store AND t.dept = s.dept"""


def _method(spark: SparkSession, folder: str, method: str) -> DataFrame:
    train, test = tables.forecast_split(spark, folder)
    return rec.reconcile_method(test, train, method)


def reconcile_bottom_up(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf forecasts equal the base forecasts."""
    _, test = tables.forecast_split(spark, folder)
    return test.select(*KEYS, TIME, "actual", F.col("base_forecast").alias("forecast"))


RECONCILE_BOTTOM_UP_SQL = f"WITH {SPLIT_CTE} SELECT store, dept, date, actual, base_forecast AS forecast FROM test"


def reconcile_top_down(spark: SparkSession, folder: str) -> DataFrame:
    """The week's chain base forecast split by training share of all sales, floored at 0."""
    return _method(spark, folder, "top_down")


RECONCILE_TOP_DOWN_SQL = f"WITH {SHARES_CTE} SELECT store, dept, date, actual, top_down AS forecast FROM wide"


def reconcile_mint(spark: SparkSession, folder: str) -> DataFrame:
    """The store's weekly base forecast split by training share of store sales, floored at 0."""
    return _method(spark, folder, "mint")


RECONCILE_MINT_SQL = f"WITH {SHARES_CTE} SELECT store, dept, date, actual, mint AS forecast FROM wide"


def fit_series_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, the ridge line from in-sample base forecasts to actuals."""
    return _stats(spark, folder).select(*KEYS, "n", "slope", "intercept")


FIT_SERIES_RIDGE_SQL = f"WITH {SHARES_CTE} SELECT store, dept, n, slope, intercept FROM shares"


def reconcile_erm(spark: SparkSession, folder: str) -> DataFrame:
    """Base forecasts adjusted by each series' ridge line, floored at 0."""
    return _method(spark, folder, "erm")


RECONCILE_ERM_SQL = f"WITH {SHARES_CTE} SELECT store, dept, date, actual, erm AS forecast FROM wide"


def worst_series_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k series with the largest bottom-up (base forecast) RMSE over the holdout."""
    _, test = tables.forecast_split(spark, folder)
    return top_k_series_by_rmse(test.withColumnRenamed("base_forecast", "forecast"), k)


WORST_SERIES_TOP_K_SQL = f"""
WITH {SPLIT_CTE},
per_series AS (
    SELECT store, dept, count(*) AS n,
           sqrt(avg((actual - base_forecast) * (actual - base_forecast))) AS rmse
    FROM test GROUP BY store, dept)
SELECT CAST(row_number() OVER (ORDER BY rmse DESC, store, dept) AS INTEGER) AS rank, store, dept, n, rmse
FROM per_series ORDER BY rmse DESC, store, dept LIMIT 10"""


def safety_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, safety stock from the spread of holdout actuals for a two-week lead time."""
    _, test = tables.forecast_split(spark, folder)
    return series_safety_stock(test).select(*KEYS, "n", "sigma", "safety_stock")


SAFETY_STOCK_SQL = f"""
WITH {SPLIT_CTE}
SELECT store, dept, count(*) AS n, stddev_samp(actual) AS sigma,
       1.645 * stddev_samp(actual) * sqrt(2.0) AS safety_stock
FROM test GROUP BY store, dept"""
