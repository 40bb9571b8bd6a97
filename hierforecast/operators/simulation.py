"""Stock, orders and lost sales played through week by week under a method's forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierforecast.functions.numeric import floor_at
from hierforecast.operators.inventory import safety_stock
from hierforecast.spec import HOLDING_RATE, KEYS, STOCKOUT_RATE, TIME

# Weeks of forecast that stock and open orders are to cover: the current one and two of lead time.
COVERED_WEEKS = 3.0


def simulate_inventory(leaves: DataFrame, holding: float = HOLDING_RATE, stockout: float = STOCKOUT_RATE) -> DataFrame:
    """Play each method and series through its weeks: method, store, dept, demand, lost_sales, holding_cost, stockout_cost, total_cost.

    leaves: (method, store, dept, date, actual, forecast). An order arrives two rows
    after it is placed. It lifts stock and open orders to three weeks of
    forecast and the safety stock. Demand beyond the stock is lost. Absent weeks are skipped.
    """
    any_method = leaves.select(*KEYS, TIME, "actual").distinct()
    safe = safety_stock(any_method).select(*KEYS, F.coalesce("safety_stock", F.lit(0.0)).alias("safe"))
    week = F.struct(TIME, F.greatest("actual", F.lit(0.0)).alias("demand"), floor_at("forecast").alias("forecast"))
    # A series' holdout weeks are a handful of rows.
    weeks = leaves.groupBy("method", *KEYS).agg(F.array_sort(F.collect_list(week)).alias("weeks")).join(safe, list(KEYS))
    zero, first = F.lit(0.0), F.col("weeks")[0]["forecast"]
    start = F.struct((first + F.col("safe")).alias("stock"), zero.alias("due"), first.alias("next"), zero.alias("demand"), zero.alias("lost"), zero.alias("held"))

    def play(now: Column, w: Column) -> Column:
        stock = now["stock"] + now["due"]
        order = F.greatest(COVERED_WEEKS * w["forecast"] + F.col("safe") - stock - now["next"], zero)
        left = F.greatest(stock - w["demand"], zero)
        return F.struct(left.alias("stock"), now["next"].alias("due"), order.alias("next"), (now["demand"] + w["demand"]).alias("demand"),
                        (now["lost"] + F.greatest(w["demand"] - stock, zero)).alias("lost"), (now["held"] + left).alias("held"))

    end = weeks.select("method", *KEYS, F.aggregate("weeks", start, play).alias("end"))
    held, lost = holding * F.col("end.held"), stockout * F.col("end.lost")
    return end.select("method", *KEYS, F.col("end.demand").alias("demand"), F.col("end.lost").alias("lost_sales"),
                      held.alias("holding_cost"), lost.alias("stockout_cost"), (held + lost).alias("total_cost"))
