"""Reports and checks on the raw sales feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierforecast.operators import feed as ops
from hierforecast.operators.clean import holiday_fridays as map_holiday_fridays
from hierforecast.operators.hierarchy import roll_up
from hierforecast.plans import tables
from hierforecast.session import fresh_dir
from hierforecast.sources.readers import read_covariates, read_sales_feed, table_path
from hierforecast.sources.writers import write_table

# The current row of each series-week: its latest delivery (ties are copies).
CURRENT_SALES_CTE = """current_sales AS (
    SELECT store, dept, date, weekly_sales, is_holiday, recorded_at
    FROM weekly_sales
    WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store, dept, date ORDER BY recorded_at DESC) = 1)"""


def read_sales_feed_query(spark: SparkSession, folder: str) -> DataFrame:
    """The sales feed under its declared schema, every stored row."""
    return read_sales_feed(spark, table_path(folder, "weekly_sales"))


READ_SALES_FEED_SQL = """
SELECT store, dept, date, weekly_sales, is_holiday, recorded_at FROM weekly_sales"""


def read_covariates_query(spark: SparkSession, folder: str) -> DataFrame:
    """The covariates' keys and nine measures, NaN read as NULL."""
    return read_covariates(spark, table_path(folder, "covariates"))


READ_COVARIATES_SQL = """
SELECT store, date,
       CASE WHEN isfinite(temperature) OR isinf(temperature) THEN temperature END AS temperature,
       CASE WHEN isfinite(fuel_price) OR isinf(fuel_price) THEN fuel_price END AS fuel_price,
       CASE WHEN isfinite(markdown1) OR isinf(markdown1) THEN markdown1 END AS markdown1,
       CASE WHEN isfinite(markdown2) OR isinf(markdown2) THEN markdown2 END AS markdown2,
       CASE WHEN isfinite(markdown3) OR isinf(markdown3) THEN markdown3 END AS markdown3,
       CASE WHEN isfinite(markdown4) OR isinf(markdown4) THEN markdown4 END AS markdown4,
       CASE WHEN isfinite(markdown5) OR isinf(markdown5) THEN markdown5 END AS markdown5,
       CASE WHEN isfinite(cpi) OR isinf(cpi) THEN cpi END AS cpi,
       CASE WHEN isfinite(unemployment) OR isinf(unemployment) THEN unemployment END AS unemployment
FROM covariates"""


def profile_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct stores, departments and series, date range and NULL sales of the feed."""
    return ops.profile_feed(tables.sales_feed(spark, folder))


PROFILE_PANEL_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT store) AS n_stores, count(DISTINCT dept) AS n_depts,
       count(DISTINCT (store, dept)) AS n_series, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE weekly_sales IS NULL) AS n_null_sales
FROM weekly_sales"""


def validate_sales_keys(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine rows with a NULL key or a conflicting repeat of their key.

    Writes the quarantine table and the deduplicated feed, and returns the
    quarantined rows as stored.
    """
    out = out_dir or fresh_dir(spark, "validate_sales_keys")
    quarantine, clean = ops.validate_sales_keys(tables.sales_feed(spark, folder))
    write_table(clean, f"{out}/current_sales")
    return write_table(quarantine, f"{out}/quarantine")


VALIDATE_SALES_KEYS_SQL = """
SELECT store, dept, date, weekly_sales, recorded_at, 'null_key' AS reason
FROM weekly_sales WHERE store IS NULL OR dept IS NULL OR date IS NULL
UNION ALL
SELECT w.store, w.dept, w.date, w.weekly_sales, w.recorded_at, 'conflicting_duplicate' AS reason
FROM weekly_sales w
JOIN (SELECT store, dept, date FROM weekly_sales GROUP BY store, dept, date
      HAVING count(DISTINCT {'s': weekly_sales, 'h': is_holiday, 'r': recorded_at}) > 1) c
  ON w.store IS NOT DISTINCT FROM c.store AND w.dept IS NOT DISTINCT FROM c.dept
 AND w.date IS NOT DISTINCT FROM c.date"""


def sales_corrections_report(spark: SparkSession, folder: str) -> DataFrame:
    """Series-weeks corrected after first delivery, with first and latest values."""
    return ops.sales_corrections(tables.sales_feed(spark, folder))


SALES_CORRECTIONS_REPORT_SQL = """
SELECT store, dept, date, count(*) AS n_records,
       first(weekly_sales ORDER BY recorded_at ASC) AS first_sales,
       first(weekly_sales ORDER BY recorded_at DESC) AS latest_sales,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS latest_recorded_at
FROM weekly_sales
GROUP BY store, dept, date
HAVING count(DISTINCT weekly_sales)
       + CASE WHEN count(*) > count(weekly_sales) THEN 1 ELSE 0 END > 1"""


def late_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales week: records, records more than a week late, late share, largest delay in days."""
    return ops.late_arrivals(tables.sales_feed(spark, folder))


LATE_ARRIVAL_SUMMARY_SQL = """
SELECT date, count(*) AS n_records,
       count(*) FILTER (WHERE epoch_us(recorded_at) > epoch_us(CAST(date + 7 AS TIMESTAMP))) AS n_late,
       n_late / n_records AS late_share,
       max(epoch_us(recorded_at) - epoch_us(CAST(date AS TIMESTAMP))) / 86400000000.0 AS max_delay_days
FROM weekly_sales GROUP BY date"""


def panel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: first and last week, weeks present, Fridays absent in between, NULL sales."""
    return ops.panel_coverage(tables.current_feed(spark, folder))


PANEL_COVERAGE_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT store, dept, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_weeks,
       CAST(floor((max(date) - DATE '1970-01-01' - 1) / 7.0)
            - floor((min(date) - DATE '1970-01-01' - 2) / 7.0) AS BIGINT) - count(DISTINCT date)
         AS n_absent_weeks,
       count(*) FILTER (WHERE weekly_sales IS NULL) AS n_null_sales
FROM current_sales GROUP BY store, dept"""


def sales_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Current weekly sales at department, store and chain level for every week."""
    sales = tables.current_feed(spark, folder)
    out = roll_up(sales, {"total_sales": F.sum("weekly_sales"), "n_series": F.count(F.lit(1))},
                  leaf_measures={"total_sales": F.col("weekly_sales"),
                                 "n_series": F.lit(1).cast("long")})
    return out.select("level", "store", "dept", "date", "total_sales", "n_series")


SALES_HIERARCHY_ROLLUP_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT 'dept' AS level, store, dept, date, weekly_sales AS total_sales, CAST(1 AS BIGINT) AS n_series
FROM current_sales
UNION ALL
SELECT 'store', store, CAST(NULL AS INTEGER), date, sum(weekly_sales), count(*)
FROM current_sales GROUP BY store, date
UNION ALL
SELECT 'chain', CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), date, sum(weekly_sales), count(*)
FROM current_sales GROUP BY date"""


def holiday_fridays(spark: SparkSession, folder: str) -> DataFrame:
    """Fridays of the weeks that hold a calendar holiday, with the calendar rows mapped to each."""
    return map_holiday_fridays(tables.holidays(spark, folder))


HOLIDAY_FRIDAYS_SQL = """
SELECT CAST(date_trunc('week', holiday_date) AS DATE) + 4 AS holiday_friday, count(*) AS n_entries
FROM holidays GROUP BY 1"""
