"""Cleaning: encoding, covariate fills, holiday flags, joins and gap fills.

The fills carry the nearest known value: the last earlier non-NULL value in
the group's order, else the first later one, else 0. A fill never adds rows
and never crosses its group.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hierforecast.operators.feed import current_sales
from hierforecast.operators.joins import broadcast_if_small
from hierforecast.operators.ordering import exact_medians
from hierforecast.spec import KEYS, MARKDOWNS, MEDIAN_FILLED, STORE_FILLED, STORE_TYPE_CODES, TIME

# Departments are grouped into blocks of this many ids when a store's
# departments are scanned in order, so that no store lands in one task.
DEPT_BLOCK = 1024
BLOCK = "__block"
# Most sales rows of a task, on average: their sorts and windows then fit in memory however large the feed is.
TASK_ROWS = 250_000
# A series' keys with its block: windows over them keep the panel's partitioning by store and block.
BLOCK_KEYS = ("store", BLOCK, "dept")


def encode_store_type(stores: DataFrame, codes: dict[str, int] = STORE_TYPE_CODES) -> DataFrame:
    """store_type_enc is the code of an exact format letter; any other value is NULL."""
    enc = None
    for letter, code in codes.items():
        enc = (F.when(F.col("store_type") == letter, F.lit(code)) if enc is None
               else enc.when(F.col("store_type") == letter, F.lit(code)))
    return stores.select("store", "store_size", enc.cast("int").alias("store_type_enc"))


def fill_constant(df: DataFrame, cols: tuple[str, ...] = MARKDOWNS, value: float = 0.0) -> DataFrame:
    """NULL or NaN in `cols` becomes `value`."""
    return df.select(*[
        F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(value)).alias(c)
        if c in cols else F.col(c) for c in df.columns])


def column_medians(df: DataFrame, cols: tuple[str, ...] = MEDIAN_FILLED) -> DataFrame:
    """One row with the exact median of each column over all rows, copies counted."""
    medians = exact_medians(df, list(cols))
    schema = ", ".join(f"{c} double" for c in cols)
    return df.sparkSession.createDataFrame([tuple(medians[c] for c in cols)], schema)


def fill_median(df: DataFrame, cols: tuple[str, ...] = MEDIAN_FILLED,
                fit_on: DataFrame | None = None) -> DataFrame:
    """NULL or NaN in `cols` becomes the column's median over `fit_on` (default: `df`)."""
    medians = column_medians(fit_on if fit_on is not None else df, cols)
    med = medians.select(*[F.col(c).alias(f"__median_{c}") for c in cols])
    # The medians are one row, so broadcasting them is bounded by construction.
    joined = df.crossJoin(F.broadcast(med))
    return joined.select(*[
        F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.col(f"__median_{c}")).alias(c)
        if c in cols else F.col(c) for c in df.columns])


def week_friday(day: Column) -> Column:
    """The Friday of the ISO week (Monday to Sunday) that contains `day`."""
    return F.date_add(F.date_trunc("week", day).cast("date"), 4)


def holiday_fridays(holidays: DataFrame) -> DataFrame:
    """Distinct Fridays of the weeks holding a holiday, with the calendar rows mapped to each."""
    return (holidays.groupBy(week_friday(F.col("holiday_date")).alias("holiday_friday"))
                    .agg(F.count(F.lit(1)).alias("n_entries")))


def flag_holidays(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """is_holiday is true exactly when the sales date equals a calendar date as given."""
    dates = (holidays.select(F.col("holiday_date").alias(TIME)).distinct()
                     .withColumn("__holiday", F.lit(True)))
    out = sales.drop("is_holiday").join(broadcast_if_small(dates), TIME, "left")
    return out.withColumn("is_holiday", F.coalesce(F.col("__holiday"), F.lit(False))).drop("__holiday")


def join_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join on store, adding store_size and store_type_enc."""
    return sales.join(broadcast_if_small(encode_store_type(stores)), "store", "left")


def dedupe_covariates(covariates: DataFrame) -> DataFrame:
    """One covariate row per (store, date); of conflicting rows one is kept whole.

    The kept row is the largest in column order (NULL smallest), so repeated
    runs agree. Copies collapse in each task's partial aggregate.
    """
    measures = [c for c in covariates.columns if c not in ("store", TIME)]
    kept = covariates.groupBy("store", TIME).agg(F.max(F.struct(*measures)).alias("__row"))
    return kept.select("store", TIME, *[F.col(f"__row.{c}").alias(c) for c in measures])


def join_covariates(sales: DataFrame, covariates: DataFrame) -> DataFrame:
    """Left join on store and exact date; repeated covariate rows count once."""
    return sales.join(dedupe_covariates(covariates), ["store", TIME], "left")


def fill_series(df: DataFrame, cols: tuple[str, ...] = ("weekly_sales",),
                keys: tuple[str, ...] = KEYS, time: str = TIME) -> DataFrame:
    """Fill NULLs within each series in time order: last earlier, else first later, else 0.

    After the forward fill only leading gaps remain, so the series' first
    non-NULL value is enough for the backward fill; no row-to-end frame is needed.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.select(*[
        F.coalesce(F.last(c, ignorenulls=True).over(running),
                   F.first(c, ignorenulls=True).over(whole),
                   F.lit(0).cast(df.schema[c].dataType)).alias(c)
        if c in cols else F.col(c) for c in df.columns])


def add_block(df: DataFrame, inner: str = "dept", block: int = DEPT_BLOCK) -> DataFrame:
    """Adds the number of the block of `block` consecutive `inner` ids that a row is in."""
    return df.withColumn(BLOCK, F.floor(F.col(inner) / F.lit(block)).cast("long"))


def fill_nested(df: DataFrame, cols: tuple[str, ...] = STORE_FILLED, outer: str = "store",
                inner: str = "dept", time: str = TIME, block: int = DEPT_BLOCK,
                outline: DataFrame | None = None) -> DataFrame:
    """Fill NULLs per `outer` group in (`inner`, `time`) order: last earlier, else first later, else 0.

    An `inner` group's first rows may take the previous `inner` group's last
    value. Rather than one window over a whole store, which would put a large
    store in one task, each block of `inner` ids is scanned by itself. What a
    block takes from the others is worked out beforehand, one row for each block.

    `df` may have its rows' blocks in BLOCK already. outline: fewer rows that
    have the same first and last known values in each block, if there are such;
    `df` is read once more without it. The keys are not NULL.
    """
    rows = df if BLOCK in df.columns else add_block(df, inner, block)
    running = Window.partitionBy(outer, BLOCK).orderBy(inner, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.select(*rows.columns, *[F.last(c, ignorenulls=True).over(running).alias(f"__own_{c}") for c in cols])
    # A partition holds few blocks, so what they take from others fits in a hash table.
    carried = _carried_values(outline if outline is not None else rows, cols, outer, inner, time).hint("shuffle_hash")
    filled = lambda c: F.coalesce(f"__own_{c}", f"__before_{c}", f"__first_{c}", F.lit(0).cast(df.schema[c].dataType))
    return out.join(carried, [outer, BLOCK], "left").select(*[filled(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def _carried_values(rows: DataFrame, cols: tuple[str, ...], outer: str, inner: str, time: str) -> DataFrame:
    """For each block of an `outer` group, the last known values before it and the group's first known ones."""
    # One number in (inner, time) order; both parts fit in 32 bits.
    place = F.col(inner).cast("long") * F.lit(1 << 32) + F.unix_date(time)
    known = lambda c: F.when(F.col(c).isNotNull(), place)
    ends = rows.groupBy(outer, BLOCK).agg(*[F.max_by(c, known(c)).alias(f"__last_{c}") for c in cols],
                                          *[F.min_by(c, known(c)).alias(f"__first_{c}") for c in cols])
    order = Window.partitionBy(outer).orderBy(BLOCK)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return ends.select(outer, BLOCK, *[F.last(f"__last_{c}", ignorenulls=True).over(earlier).alias(f"__before_{c}") for c in cols],
                       *[F.first(f"__first_{c}", ignorenulls=True).over(whole).alias(f"__first_{c}") for c in cols])


def prepare_covariates(covariates: DataFrame) -> DataFrame:
    """Markdowns NULL -> 0 and CPI / unemployment NULL -> whole-table median."""
    return fill_median(fill_constant(covariates, MARKDOWNS, 0.0), MEDIAN_FILLED)


def _by_block(sales: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """`sales` dealt by store and block over the session's shuffle partitions, or over more if those would be too large."""
    tasks = -(-sales.count() // task_rows)
    usual = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sales.repartition(*([tasks] if tasks > usual else []), "store", BLOCK)


def joined_panel(sales: DataFrame, stores: DataFrame, covariates: DataFrame,
                 holidays: DataFrame, latest_by: str | None = None) -> DataFrame:
    """Sales with store attributes, prepared covariates and calendar holiday flags, before any gap filling.

    latest_by: reduces repeated series-weeks to their latest row by this column.
    The sales are shuffled once, narrow as they are, by store and block of
    departments. BLOCK stays in the result, so that fills and windows by
    BLOCK_KEYS work on the same partitions.
    """
    return _joined(add_block(sales), stores, dedupe_covariates(prepare_covariates(covariates)), holidays, latest_by)


def _joined(sales: DataFrame, stores: DataFrame, prepared: DataFrame, holidays: DataFrame, latest_by: str | None) -> DataFrame:
    by_block = prepared.join(sales.select("store", BLOCK).distinct(), "store")
    panel = _by_block(sales.select(*BLOCK_KEYS, TIME, "weekly_sales", *([latest_by] if latest_by else [])))
    if latest_by:
        panel = current_sales(panel, ("weekly_sales",), (*BLOCK_KEYS, TIME), latest_by)
    # A partition holds the weeks of a few stores, so their covariates fit in a hash table.
    panel = panel.join(by_block.hint("shuffle_hash"), ["store", BLOCK, TIME], "left")
    panel = flag_holidays(join_stores(panel, stores), holidays)
    return panel.select(*KEYS, TIME, "weekly_sales", "is_holiday", *STORE_FILLED, BLOCK)


def _outline(sales: DataFrame, stores: DataFrame, prepared: DataFrame) -> DataFrame:
    """The first and the last department of each block and week, with the store's attributes and covariates.

    These are the same for all departments, so no other row of a block can hold
    its first or last known value.
    """
    ends = sales.groupBy("store", BLOCK, TIME).agg(F.min("dept").alias("__lo"), F.max("dept").alias("__hi"))
    joined = join_stores(ends.join(prepared, ["store", TIME], "left"), stores)
    return joined.withColumn("dept", F.explode(F.array("__lo", "__hi")))


def clean_panel(sales: DataFrame, stores: DataFrame, covariates: DataFrame,
                holidays: DataFrame, latest_by: str | None = None) -> DataFrame:
    """The joined panel with its gaps filled: sales per series, then store attributes and covariates per store."""
    sales, prepared = add_block(sales), dedupe_covariates(prepare_covariates(covariates))
    joined = _joined(sales, stores, prepared, holidays, latest_by)
    return fill_nested(fill_series(joined, ("weekly_sales",), BLOCK_KEYS), STORE_FILLED, outline=_outline(sales, stores, prepared))
