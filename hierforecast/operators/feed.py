"""Operators on the raw sales feed: current rows, key checks and feed reports.

The feed may deliver a series-week more than once: exact copies, and later
corrections with a later `recorded_at`. The current row of a key is its row
with the latest `recorded_at`; rows tied there are identical copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierforecast.spec import KEYS, TIME

SALES_KEY = (*KEYS, TIME)
_MICROS_PER_DAY = 86_400_000_000


def current_sales(feed: DataFrame, value_cols: tuple[str, ...] = ("weekly_sales", "is_holiday"),
                  keys: tuple[str, ...] = SALES_KEY, order_col: str = "recorded_at") -> DataFrame:
    """One row per key: the values of its latest row by `order_col`.

    An aggregate with a map-side partial step, so each task first reduces its
    own rows and only one row per key and task is shuffled. NULL values of the
    latest row are kept.
    """
    aggs = [F.max_by(c, order_col).alias(c) for c in value_cols]
    return feed.groupBy(*keys).agg(*aggs, F.max(order_col).alias(order_col))


def reject_null_keys(feed: DataFrame, keys: tuple[str, ...] = SALES_KEY) -> DataFrame:
    """Rows whose key columns are all present."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return feed.where(cond)


def validate_sales_keys(feed: DataFrame, keys: tuple[str, ...] = SALES_KEY,
                        compared: tuple[str, ...] = ("weekly_sales", "is_holiday", "recorded_at")
                        ) -> tuple[DataFrame, DataFrame]:
    """Split the feed into quarantined rows and the deduplicated feed.

    A row is quarantined with reason 'null_key' when a key column is NULL, and
    with 'conflicting_duplicate' when rows of its key differ in any compared
    column (NULL equal to NULL); every row of such a key is listed, copies
    included. The second result is the current row of every non-NULL key.
    """
    null_key = None
    for k in keys:
        c = F.col(k).isNull()
        null_key = c if null_key is None else null_key | c
    signature = F.struct(*[F.col(c) for c in compared])
    # Differing rows make the smallest and largest signature of a key differ.
    conflicts = (feed.groupBy(*keys)
                     .agg(F.min(signature).alias("lo"), F.max(signature).alias("hi"))
                     .where(~F.col("lo").eqNullSafe(F.col("hi")))
                     .select(*keys))
    cols = [*keys, "weekly_sales", "recorded_at"]
    nulls = feed.where(null_key).select(*cols, F.lit("null_key").alias("reason"))
    key_match = [feed[k].eqNullSafe(conflicts[k]) for k in keys]
    dup = (feed.join(conflicts, on=key_match, how="left_semi")
               .select(*cols, F.lit("conflicting_duplicate").alias("reason")))
    quarantine = nulls.unionByName(dup)
    clean = current_sales(reject_null_keys(feed, keys), keys=keys)
    return quarantine, clean


def sales_corrections(feed: DataFrame, keys: tuple[str, ...] = SALES_KEY) -> DataFrame:
    """Keys whose rows carry more than one distinct weekly_sales value (NULL counts as one).

    Reports the row count, the first and latest value and their record times.
    Most keys come once, so rows are dealt by key before they are grouped: a
    task then holds its own keys only, not those of all the files it reads.
    """
    ws = F.col("weekly_sales")
    return (feed.repartition(*keys).groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("n_records"),
                     F.min(ws).alias("__lo"), F.max(ws).alias("__hi"),
                     F.count(ws).alias("__n_values"),
                     F.min_by(ws, "recorded_at").alias("first_sales"),
                     F.max_by(ws, "recorded_at").alias("latest_sales"),
                     F.min("recorded_at").alias("first_recorded_at"),
                     F.max("recorded_at").alias("latest_recorded_at"))
                .where((F.col("__lo") < F.col("__hi"))
                       | ((F.col("__n_values") > 0) & (F.col("__n_values") < F.col("n_records"))))
                .select(*keys, "n_records", "first_sales", "latest_sales",
                        "first_recorded_at", "latest_recorded_at"))


def _micros_since_day_start(ts: str, day: str) -> Column:
    """Microseconds from 00:00 UTC of `day` to the instant `ts`."""
    return F.unix_micros(F.col(ts)) - F.unix_date(F.col(day)).cast("long") * F.lit(_MICROS_PER_DAY)


def late_arrivals(feed: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per sales week: records, records later than `grace_days` after the week's date, the
    late share and the largest delay in (fractional) days."""
    delay = _micros_since_day_start("recorded_at", TIME)
    late = delay > F.lit(grace_days * _MICROS_PER_DAY)
    return (feed.groupBy(TIME)
                .agg(F.count(F.lit(1)).alias("n_records"),
                     F.count(F.when(late, 1)).alias("n_late"),
                     (F.max(delay) / F.lit(float(_MICROS_PER_DAY))).alias("max_delay_days"))
                .select(TIME, "n_records", "n_late",
                        (F.col("n_late") / F.col("n_records")).alias("late_share"),
                        "max_delay_days"))


def fridays_between(first: Column, last: Column) -> Column:
    """Number of Fridays from `first` to `last`, both included (1970-01-02 was a Friday)."""
    def fridays_up_to(day_number: Column) -> Column:
        return F.floor((day_number - F.lit(1)) / F.lit(7.0))
    return (fridays_up_to(F.unix_date(last)) - fridays_up_to(F.unix_date(first) - F.lit(1))).cast("long")


def panel_coverage(sales: DataFrame) -> DataFrame:
    """Per series of current sales: span, weeks present, Fridays absent inside the span,
    and weeks with NULL sales."""
    return (sales.groupBy(*KEYS)
                 .agg(F.min(TIME).alias("first_date"), F.max(TIME).alias("last_date"),
                      F.count_distinct(TIME).alias("n_weeks"),
                      F.count(F.when(F.col("weekly_sales").isNull(), 1)).alias("n_null_sales"))
                 .select(*KEYS, "first_date", "last_date", "n_weeks",
                         (fridays_between(F.col("first_date"), F.col("last_date"))
                          - F.col("n_weeks")).alias("n_absent_weeks"),
                         "n_null_sales"))


def profile_feed(feed: DataFrame) -> DataFrame:
    """One row: rows, distinct stores, departments and series, date range and NULL sales.

    Rows are first reduced to one per series with a partial aggregate, so the
    distinct counts run over series rather than over every feed row.
    """
    per_series = (feed.groupBy(*KEYS)
                      .agg(F.count(F.lit(1)).alias("n"),
                           F.min(TIME).alias("lo"), F.max(TIME).alias("hi"),
                           F.count(F.when(F.col("weekly_sales").isNull(), 1)).alias("nulls")))
    return per_series.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count_distinct("store").alias("n_stores"),
        F.count_distinct("dept").alias("n_depts"),
        F.count(F.lit(1)).alias("n_series"),
        F.min("lo").alias("first_date"), F.max("hi").alias("last_date"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("long").alias("n_null_sales"))
