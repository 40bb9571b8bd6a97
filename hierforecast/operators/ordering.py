"""Positions in one global order, computed without a single-task window.

A window with no partition key sends every row to one task. Instead the rows
are range-partitioned and sorted, each row takes its position inside its
partition, and each partition's starting offset is the sum of the row counts
of the partitions before it. Only one count per partition reaches the driver,
so the driver's share is bounded by the partition count, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition id in the upper 31 bits and
# the row's position within the partition in the lower 33 bits.
_POSITION_BITS = 33


def global_row_index(df: DataFrame, order_cols: list[str], index_col: str = "idx",
                     num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based position of each row in ascending `order_cols` order.

    Ties in `order_cols` are broken by input position, so heavily repeated
    sort keys still spread over many range partitions. The indexed rows are
    checkpointed to the session's checkpoint folder, so the offsets and the
    rows come from the same stored data, even if an executor is lost.
    """
    spark = df.sparkSession
    n_parts = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    tie = "__tie"
    ordered = (df.withColumn(tie, F.monotonically_increasing_id())
                 .repartitionByRange(n_parts, *order_cols, tie)
                 .sortWithinPartitions(*order_cols, tie)
                 .withColumn("__mid", F.monotonically_increasing_id())
                 .withColumn("__part", F.shiftright("__mid", _POSITION_BITS))
                 .withColumn("__pos", F.col("__mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
                 .drop(tie, "__mid"))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("__part").count().collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["__part"]):
        offsets.append((row["__part"], running))
        running += row["count"]
    offsets_df = spark.createDataFrame(offsets or [(0, 0)], "__part long, __offset long")
    return (ordered.join(F.broadcast(offsets_df), "__part")
                   .withColumn(index_col, F.col("__offset") + F.col("__pos"))
                   .drop("__part", "__pos", "__offset"))


# Rank accuracy asked of each approximate-quantile pass: its rank error is at
# most 1/_APPROX_ACCURACY of the values it runs over.
_APPROX_ACCURACY = 10_000
# The bracket around the middle ranks is widened by this many rank errors on each side.
_BRACKET_MARGIN = 4.0 / _APPROX_ACCURACY
# Most values per column gathered into one task to read off the exact middle.
BAND_MAX_VALUES = 1_000_000
# Narrowing passes tried before a column falls back to the full sort.
_MAX_NARROWING = 6


def _clean_values(col: str) -> Column:
    """The column as double, NaN as NULL."""
    c = F.col(col).cast("double")
    return F.when(~F.isnan(c), c)


def _in_range(v: Column, lo: float | None, hi: float | None) -> Column:
    cond = v.isNotNull()
    if lo is not None:
        cond = cond & (v >= F.lit(lo))
    if hi is not None:
        cond = cond & (v <= F.lit(hi))
    return cond


def exact_medians(df: DataFrame, cols: list[str],
                  band_max: int = BAND_MAX_VALUES) -> dict[str, float | None]:
    """Exact median of the non-NULL, non-NaN values of each of `cols`.

    For an even count it is the mean of the two middle values. Selection by
    bracketing, without sorting the column: an approximate-quantile pass
    brackets the middle ranks between two values, a counting pass proves how
    many values lie below and inside the bracket, and once a bracket holds at
    most `band_max` values they are gathered and the middle read off exactly.
    A bracket that is too wide is narrowed by another pass over its values
    only; one that misses the middle ranks (or never narrows) falls back to a
    distributed sort. All columns share each pass.
    """
    vals = df.select(*[_clean_values(c).alias(c) for c in cols])
    counts = vals.agg(*[F.count(c).alias(c) for c in cols]).first()
    # Per column: target ranks (0-based) and bracket [lo, hi], values below it and inside it.
    state = {}
    for c in cols:
        n = int(counts[c])
        if n:
            state[c] = {"ranks": ((n - 1) // 2, n // 2), "lo": None, "hi": None, "below": 0, "band": n}
    result: dict[str, float | None] = {c: None for c in cols}
    fallback: list[str] = []
    for _ in range(_MAX_NARROWING):
        wide = [c for c, s in state.items() if s["band"] > band_max]
        if not wide:
            break
        quantiles = []
        for c in wide:
            s = state[c]
            p_lo = max((s["ranks"][0] - s["below"]) / s["band"] - _BRACKET_MARGIN, 0.0)
            p_hi = min((s["ranks"][1] - s["below"] + 1) / s["band"] + _BRACKET_MARGIN, 1.0)
            v = F.when(_in_range(F.col(c), s["lo"], s["hi"]), F.col(c))
            quantiles.append(F.percentile_approx(v, [p_lo, p_hi], _APPROX_ACCURACY).alias(c))
        bounds = vals.agg(*quantiles).first()
        tallies = []
        for c in wide:
            lo, hi = bounds[c]
            tallies += [F.count_if(F.col(c) < F.lit(lo)).alias(f"{c}__below"),
                        F.count_if(_in_range(F.col(c), lo, hi)).alias(f"{c}__band")]
        tally = vals.agg(*tallies).first()
        for c in wide:
            s = state[c]
            below, band = int(tally[f"{c}__below"]), int(tally[f"{c}__band"])
            if below <= s["ranks"][0] and s["ranks"][1] < below + band:
                if bounds[c][0] == bounds[c][1]:
                    # One value fills the bracket (a hot value): both middle values are it.
                    result[c] = bounds[c][0]
                    del state[c]
                else:
                    s.update(lo=bounds[c][0], hi=bounds[c][1], below=below, band=band)
            else:
                fallback.append(c)
                del state[c]
    for c in [c for c, s in state.items() if s["band"] > band_max]:
        fallback.append(c)
        del state[c]
    if state:
        # Each band is proven to hold at most band_max values before it is gathered.
        bands = vals.agg(*[
            F.sort_array(F.collect_list(F.when(_in_range(F.col(c), s["lo"], s["hi"]), F.col(c)))).alias(c)
            for c, s in state.items()]).first()
        for c, s in state.items():
            band = bands[c]
            a, b = band[s["ranks"][0] - s["below"]], band[s["ranks"][1] - s["below"]]
            result[c] = (a + b) / 2.0
    for c in fallback:
        result[c] = _sorted_median(vals, c)
    return result


def _sorted_median(vals: DataFrame, col: str) -> float | None:
    """Exact median by a distributed sort: positions from global_row_index."""
    values = vals.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return None
    lo, hi = (n - 1) // 2, n // 2
    indexed = global_row_index(values, ["v"], "i")
    return indexed.where(F.col("i").isin(lo, hi)).agg(F.avg("v")).first()[0]


def exact_median(df: DataFrame, col: str) -> DataFrame:
    """One-row DataFrame with the exact median of the non-NULL, non-NaN values of `col`."""
    value = exact_medians(df, [col])[col]
    return df.sparkSession.createDataFrame([(value,)], f"{col} double")
