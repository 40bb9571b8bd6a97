"""Accuracy and significance reports over the reconciled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierforecast.operators import evaluate as ev
from hierforecast.operators.hierarchy import roll_up
from hierforecast.operators.reconcile import reconcile_leaves
from hierforecast.plans import tables
from hierforecast.plans.reconciliation import RECONCILED_CTE, reconciled_table
from hierforecast.session import fresh_dir
from hierforecast.sources.writers import write_report_csv, write_table
from hierforecast.spec import KEYS, TIME

# Accuracy per method and level plus the raw model's leaf row, rounded half to even.
ACCURACY_CTE = f"""{RECONCILED_CTE},
scored AS (
    SELECT method, level, actual, forecast FROM reconciled
    UNION ALL
    SELECT 'base_gbm', 'dept', actual, forecast FROM reconciled WHERE method = 'bottom_up' AND level = 'dept'),
accuracy AS (
    SELECT method, level,
           round_even(sqrt(avg((actual - forecast) * (actual - forecast))), 0) AS rmse,
           round_even(100.0 * avg(abs((actual - forecast) / actual)) FILTER (WHERE actual <> 0), 1) AS mape_pct
    FROM scored GROUP BY method, level)"""

# Leaf errors of bottom_up and each other method, paired by key.
PAIRS_CTE = f"""{RECONCILED_CTE},
leaf AS (SELECT * FROM reconciled WHERE level = 'dept'),
pairs AS (
    SELECT m.method, m.store, m.dept, m.date, b.actual - b.forecast AS baseline_error,
           m.actual - m.forecast AS method_error
    FROM leaf m JOIN leaf b ON b.method = 'bottom_up' AND m.store = b.store AND m.dept = b.dept
                           AND m.date = b.date
    WHERE m.method IN ('top_down', 'mint', 'erm'))"""

# Newey-West long-run variance of d = e_bottom_up^2 - e_method^2 in (store, dept, date) order.
LRV_CTE = f"""{PAIRS_CTE},
seq AS (
    SELECT method, baseline_error * baseline_error - method_error * method_error AS d,
           row_number() OVER (PARTITION BY method ORDER BY store, dept, date) AS i
    FROM pairs),
moments AS (
    SELECT method, count(*) AS n, avg(d) AS mean_d,
           CAST(floor(pow(count(*), 1.0 / 3.0)) AS INTEGER) AS q
    FROM seq GROUP BY method),
centred AS (SELECT s.method, s.i, s.d - m.mean_d AS c FROM seq s JOIN moments m USING (method)),
gamma0 AS (SELECT c.method, sum(c.c * c.c) / any_value(m.n) AS g0
           FROM centred c JOIN moments m USING (method) GROUP BY c.method),
cross_terms AS (
    SELECT a.method,
           sum(a.c * b.c * 2.0 * (1.0 - (a.i - b.i) / (m.q + 1.0)) / (m.n - (a.i - b.i))) AS s
    FROM centred a JOIN moments m ON a.method = m.method
    JOIN centred b ON a.method = b.method AND a.i - b.i BETWEEN 1 AND m.q
    GROUP BY a.method),
lrv AS (
    SELECT m.method, m.n, m.q AS max_lag, m.mean_d, g.g0 AS gamma0,
           greatest(g.g0 + coalesce(x.s, 0.0), 1e-10) AS lrv
    FROM moments m JOIN gamma0 g USING (method) LEFT JOIN cross_terms x USING (method)),
dm AS (SELECT *, mean_d / sqrt(lrv / n) AS dm_stat FROM lrv),
-- erfc(|z| / sqrt 2) as 2/sqrt(pi) times the integral of exp(-t^2) from x to x + 10, Simpson's rule.
dm_p AS (
    SELECT dm.*,
           (SELECT 2.0 / sqrt(pi()) * (0.0005 / 3.0) * sum(
                       CASE WHEN k = 0 OR k = 20000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END
                       * exp(-pow(abs(dm.dm_stat) / sqrt(2.0) + k * 0.0005, 2)))
            FROM range(0, 20001) r(k)) AS p_value
    FROM dm)"""


def accuracy_report(reconciled: DataFrame) -> DataFrame:
    return ev.accuracy_table(reconciled)


def accuracy_report_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Score every method at every level and write the accuracy report as CSV."""
    out = out_dir or fresh_dir(spark, "accuracy_report")
    reconciled = write_table(reconciled_table(spark, folder), f"{out}/reconciled", ("method", "level"))
    acc = write_table(accuracy_report(reconciled), f"{out}/accuracy")
    write_report_csv(acc, f"{out}/accuracy_csv")
    return acc


ACCURACY_REPORT_JOB_SQL = f"WITH {ACCURACY_CTE} SELECT * FROM accuracy"


def store_accuracy_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Store-level holdout RMSE and MAPE per method and store, unrounded."""
    stores = reconciled_table(spark, folder).where(F.col("level") == "store")
    return ev.error_metrics(stores, ["method", "store"]).select("method", "store", "n", "rmse", "mape_pct")


STORE_ACCURACY_BY_METHOD_SQL = f"""
WITH {RECONCILED_CTE}
SELECT method, store, count(*) AS n, sqrt(avg((actual - forecast) * (actual - forecast))) AS rmse,
       100.0 * avg(abs((actual - forecast) / actual)) FILTER (WHERE actual <> 0) AS mape_pct
FROM reconciled WHERE level = 'store' GROUP BY method, store"""


def holiday_week_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf RMSE per method in holiday weeks against other holdout weeks."""
    leaves = reconciled_table(spark, folder).where(F.col("level") == "dept")
    dates = (tables.holidays(spark, folder).select(F.col("holiday_date").alias(TIME)).distinct()
             .withColumn("__h", F.lit(True)))
    flagged = (leaves.join(F.broadcast(dates), TIME, "left")
                     .withColumn("is_holiday", F.coalesce("__h", F.lit(False))))
    return ev.error_metrics(flagged, ["method", "is_holiday"]).select("method", "is_holiday", "n", "rmse")


HOLIDAY_WEEK_ACCURACY_SQL = f"""
WITH {RECONCILED_CTE}
SELECT method, date IN (SELECT holiday_date FROM holidays) AS is_holiday, count(*) AS n,
       sqrt(avg((actual - forecast) * (actual - forecast))) AS rmse
FROM reconciled WHERE level = 'dept' GROUP BY 1, 2"""


def pair_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf errors of bottom-up and each other method, matched by series-week."""
    train, test = tables.forecast_split(spark, folder)
    return ev.errors_side_by_side(reconcile_leaves(test, train))


def _stored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The error pairs, worked out once for the passes that the variance makes over them."""
    return write_table(pair_errors(spark, folder), f"{fresh_dir(spark, 'error_pairs')}/pairs")


PAIR_ERRORS_SQL = f"WITH {PAIRS_CTE} SELECT * FROM pairs"


def long_run_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Newey-West variance of the squared-error differential against bottom-up, per method."""
    return ev.long_run_variance(_stored_pairs(spark, folder))


LONG_RUN_VARIANCE_SQL = f"WITH {LRV_CTE} SELECT method, n, max_lag, mean_d, gamma0, lrv FROM lrv"


def dm_test(spark: SparkSession, folder: str) -> DataFrame:
    """Diebold-Mariano statistic and two-sided p-value of each method against bottom-up."""
    out = ev.dm_test(_stored_pairs(spark, folder))
    return out.select("method", "n", "dm_stat", "p_value")


DM_TEST_SQL = f"WITH {LRV_CTE} SELECT method, n, dm_stat, p_value FROM dm_p"


def significance_report_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Test mint and erm leaf forecasts against bottom-up and write the verdicts."""
    out = out_dir or fresh_dir(spark, "significance_report")
    reconciled = write_table(reconciled_table(spark, folder), f"{out}/reconciled", ("method", "level"))
    pairs = ev.pair_errors(reconciled, methods=("mint", "erm"))
    return write_table(ev.dm_test(pairs), f"{out}/significance")


SIGNIFICANCE_REPORT_JOB_SQL = f"""
WITH {LRV_CTE}
SELECT 'bottom_up' AS baseline, method, n, max_lag, dm_stat, p_value,
       CASE WHEN p_value < 0.05 AND dm_stat > 0 THEN 'better'
            WHEN p_value < 0.05 AND dm_stat < 0 THEN 'worse' ELSE 'not_significant' END AS verdict
FROM dm_p WHERE method IN ('mint', 'erm')"""


def significance_by_lag(spark: SparkSession, folder: str, lags: tuple[int, ...] = (0, 1, 2, 3, 4),
                        methods: tuple[str, ...] = ("mint", "erm")) -> DataFrame:
    """Test `methods` against bottom-up at every level and with several lag truncations of the variance.

    The products of all lags are summed in one pass and weighted anew for each
    truncation. One row for each level, method and max_lag below n - 1.
    """
    train, test = tables.forecast_split(spark, folder)
    columns = ["actual", "bottom_up", *methods]
    levels = roll_up(reconcile_leaves(test, train), {c: F.sum(c) for c in columns})
    error = lambda m: F.col("actual") - F.col(m)
    pairs = levels.select("level", *KEYS, TIME, error("bottom_up").alias("baseline_error"), *[error(m).alias(m) for m in methods]) \
                  .unpivot(["level", *KEYS, TIME, "baseline_error"], list(methods), "method", "method_error") \
                  .withColumn("method", F.concat_ws("/", "level", "method"))
    pairs = write_table(pairs, f"{fresh_dir(spark, 'significance_by_lag')}/pairs")
    products = ev.lagged_products(pairs, max_lag=max(lags)).drop("max_lag")
    each = products.withColumn("max_lag", F.explode(F.array(*[F.lit(q) for q in lags]))).where("lag <= max_lag and max_lag < n - 1")
    name = F.split("method", "/")
    return ev.dm_verdicts(ev.newey_west(each)).select(name[0].alias("level"), name[1].alias("method"), "max_lag", "n", "dm_stat", "p_value", "verdict")
