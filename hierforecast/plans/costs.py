"""Inventory cost jobs over the reconciled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hierforecast.operators import inventory as inv
from hierforecast.operators.reports import cost_breakdown as breakdown
from hierforecast.plans.reconciliation import RECONCILED_CTE, reconciled_table
from hierforecast.session import fresh_dir
from hierforecast.sources.writers import write_report_csv, write_table

# Per method and series: safety stock and the three costs, each rounded half to even.
COSTS_TAIL = """raw_costs AS (
    SELECT method, store, dept,
           1.645 * stddev_samp(actual) * sqrt(2.0) AS ss,
           0.25 * 1.645 * stddev_samp(actual) * sqrt(2.0) AS hold,
           CAST(avg(greatest(CAST(actual AS DECIMAL(38,12)) - CAST(forecast AS DECIMAL(38,12)), 0)) * 1.5 AS DOUBLE) AS outc
    FROM reconciled WHERE level = 'dept' AND method IN ('bottom_up', 'mint')
    GROUP BY method, store, dept),
costs AS (
    SELECT method, store, dept, round_even(ss, 0) AS safety_stock, round_even(hold, 2) AS holding_cost,
           round_even(outc, 2) AS stockout_cost, round_even(hold + outc, 2) AS total_cost
    FROM raw_costs),
summary AS (
    SELECT method, coalesce(sum(holding_cost), 0.0) AS holding_cost,
           coalesce(sum(stockout_cost), 0.0) AS stockout_cost, coalesce(sum(total_cost), 0.0) AS total_cost
    FROM costs GROUP BY method)"""

COSTS_CTE = f"{RECONCILED_CTE},\n{COSTS_TAIL}"


def series_costs(spark: SparkSession, folder: str) -> DataFrame:
    return inv.inventory_costs(reconciled_table(spark, folder))


def inventory_cost_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write per-series costs (table and CSV) and the per-method summary; return the detail."""
    out = out_dir or fresh_dir(spark, "inventory_cost")
    reconciled = write_table(reconciled_table(spark, folder), f"{out}/reconciled", ("method", "level"))
    detail = write_table(inv.inventory_costs(reconciled), f"{out}/series_costs")
    write_report_csv(detail, f"{out}/series_costs_csv", single_file=False)
    summary = write_table(inv.cost_summary(detail), f"{out}/cost_summary")
    write_report_csv(summary, f"{out}/cost_summary_csv")
    return detail


INVENTORY_COST_JOB_SQL = f"WITH {COSTS_CTE} SELECT * FROM costs"


def cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total holding, stockout and overall cost per method."""
    return inv.cost_summary(series_costs(spark, folder))


COST_SUMMARY_SQL = f"WITH {COSTS_CTE} SELECT * FROM summary"


def cost_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Total cost of bottom-up minus that of mint, signed and absolute."""
    return inv.cost_difference(cost_summary(spark, folder))


COST_DIFFERENCE_SQL = f"""
WITH {COSTS_CTE}
SELECT 'bottom_up' AS baseline, 'mint' AS method,
       max(total_cost) FILTER (WHERE method = 'bottom_up') AS baseline_total,
       max(total_cost) FILTER (WHERE method = 'mint') AS method_total,
       baseline_total - method_total AS difference, abs(baseline_total - method_total) AS abs_difference
FROM summary"""


def cost_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """One row per method and cost component."""
    return breakdown(cost_summary(spark, folder))


COST_BREAKDOWN_SQL = f"""
WITH {COSTS_CTE}
SELECT method, 'holding_cost' AS component, holding_cost AS cost FROM summary
UNION ALL SELECT method, 'stockout_cost', stockout_cost FROM summary
UNION ALL SELECT method, 'total_cost', total_cost FROM summary"""
