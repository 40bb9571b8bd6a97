"""Each series-week's sales in the comparable week a year earlier, found by date rather than by counting rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hierforecast.spec import KEYS, TIME

# Ordinary weeks look back a whole year of weeks; a holiday can move by some weeks from year to year.
YEAR_DAYS = 364
HOLIDAY_DAYS = 300


def same_week_last_year(sales: DataFrame, holidays: DataFrame, year_days: int = YEAR_DAYS, holiday_days: int = HOLIDAY_DAYS) -> DataFrame:
    """Add match_date and match_sales to `sales` (store, dept, date, weekly_sales), one row for each of its series-weeks.

    A week without holidays is matched with the series' latest such week at
    least `year_days` earlier; a week with holidays with the latest one at least
    `holiday_days` earlier that has one of them in common. Weeks without sales
    are passed over. Names of holidays are compared without case and outer blanks.
    """
    name = F.regexp_replace(F.lower("holiday_name"), r"^\s+|\s+$", "")
    # A few dates a year.
    named = holidays.select(F.col("holiday_date").alias(TIME), name.alias("name")).distinct().groupBy(TIME).agg(F.collect_list("name").alias("names"))
    rows = sales.select(*KEYS, TIME, "weekly_sales").join(F.broadcast(named), TIME, "left").withColumn("day", F.unix_date(TIME))
    known = F.when(F.col("weekly_sales").isNotNull(), F.struct(TIME, "weekly_sales"))

    def latest(by: list[str], days: int):
        return F.last(known, ignorenulls=True).over(Window.partitionBy(*by).orderBy("day").rangeBetween(Window.unboundedPreceding, -days))

    plain = rows.where("names is null").withColumn("match", latest(list(KEYS), year_days))
    # A week with several holidays has a match for each; the latest counts.
    festive = (rows.where("names is not null").withColumn("name", F.explode("names")).withColumn("match", latest([*KEYS, "name"], holiday_days))
               .groupBy(*KEYS, TIME).agg(F.max("match").alias("match")))
    columns = [*KEYS, TIME, F.col(f"match.{TIME}").alias("match_date"), F.col("match.weekly_sales").alias("match_sales")]
    return plain.select(*columns).unionByName(festive.select(*columns))
