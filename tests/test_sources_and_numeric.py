"""Readers, writers, the rounding helper and exact medians."""

import datetime as dt
import decimal
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hierforecast.functions.numeric import floor_at, round_half_even
from hierforecast.operators.ordering import exact_median, exact_medians
from hierforecast.sources.readers import SchemaMismatch, read_covariates, read_sales_feed, read_stores
from hierforecast.sources.writers import read_report_csv, write_report_csv


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)


def test_csv_sales_feed_reads_missing_markers(spark, scratch):
    # Invented feed lines: NA and an empty cell both mean missing; columns come in another order.
    _write(f"{scratch}/sales.csv",
           "Dept,Store,Date,Weekly_Sales,Is_Holiday,Recorded_At\n"
           "1,2,2021-01-01,10.5,false,2021-01-02 00:00:00\n"
           "3,2,2021-01-08,NA,,2021-01-09 00:00:00\n")
    rows = read_sales_feed(spark, f"{scratch}/sales.csv", fmt="csv").orderBy("dept").collect()
    assert [(r.store, r.dept, r.date, r.weekly_sales, r.is_holiday) for r in rows] == [
        (2, 1, dt.date(2021, 1, 1), 10.5, False), (2, 3, dt.date(2021, 1, 8), None, None)]


def test_csv_missing_column_is_an_error(spark, scratch):
    _write(f"{scratch}/stores.csv", "store,store_type\n1,A\n")
    with pytest.raises(SchemaMismatch):
        read_stores(spark, f"{scratch}/stores.csv", fmt="csv").collect()


def test_csv_stores_keep_blanks_and_take_plain_headers(spark, scratch):
    _write(f"{scratch}/plain.csv", 'Size,Type,Store,Note\r151315, A ,1,x\rNA,"B, ""new""",2,\r 7,,3,y\r')
    rows = read_stores(spark, f"{scratch}/plain.csv", fmt="csv").orderBy("store").collect()
    assert [tuple(r) for r in rows] == [(1, " A ", 151315), (2, 'B, "new"', None), (3, None, 7)]


def test_csv_sales_need_no_correction_time(spark, scratch):
    _write(f"{scratch}/plain_sales.csv", "Store,Dept,Date,Weekly_Sales,IsHoliday\n1,2,2021-01-01,10.5,TRUE\n")
    row = read_sales_feed(spark, f"{scratch}/plain_sales.csv", fmt="csv").first()
    assert (row.weekly_sales, row.is_holiday) == (10.5, True) and row.recorded_at is not None


def test_parquet_covariates_nan_reads_as_missing(spark, scratch):
    df = spark.createDataFrame(
        [(1, dt.date(2021, 1, 1), float("nan"), 3.1, None, None, None, None, None, 211.0, 7.5, False)],
        "store long, date date, temperature double, fuel_price double, markdown1 double, "
        "markdown2 double, markdown3 double, markdown4 double, markdown5 double, cpi double, "
        "unemployment double, is_holiday boolean")
    df.write.parquet(f"{scratch}/cov")
    row = read_covariates(spark, f"{scratch}/cov").first()
    assert row.temperature is None and row.fuel_price == 3.1 and "is_holiday" not in row.asDict()


def test_report_csv_round_trip_keeps_values(spark, scratch):
    schema = "name string, x double, n long"
    rows = [("a", 0.1 + 0.2, 1), ("b", None, None), ("c", -1234567.891011, 3), ("", 1e-300, 4)]
    write_report_csv(spark.createDataFrame(rows, schema), f"{scratch}/r")
    back = read_report_csv(spark, f"{scratch}/r", schema).collect()
    assert sorted(tuple(r) for r in back if r.name) == sorted(r for r in rows if r[0])


def _py_round(x, d):
    return float(decimal.Decimal(x).quantize(decimal.Decimal(1).scaleb(-d), decimal.ROUND_HALF_EVEN))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=30),
       st.integers(min_value=0, max_value=3))
def test_round_half_even_matches_exact_decimal(spark, values, d):
    edge = [2.5, 3.5, -2.5, 1.015, 2.675, 0.125, 1234.5]
    data = [(v,) for v in values + edge]
    got = spark.createDataFrame(data, "x double").select(round_half_even("x", d).alias("r")).collect()
    for (x,), r in zip(data, got):
        assert r.r == _py_round(x, d), (x, d, r.r)


def test_floor_keeps_null(spark):
    got = spark.createDataFrame([(-1.0,), (None,), (2.0,)], "x double").select(floor_at("x").alias("y"))
    assert [r.y for r in got.collect()] == [0.0, None, 2.0]


def _median_of(values):
    clean = sorted(v for v in values if v is not None and not math.isnan(v))
    if not clean:
        return None
    n = len(clean)
    return (clean[(n - 1) // 2] + clean[n // 2]) / 2.0


@pytest.mark.parametrize("band_max", [1_000_000, 40, 1])
def test_exact_medians_match_sorted_middle(spark, band_max):
    # Repeats, NULL, NaN, an even and an odd count, and a heavy repeated value.
    a = [float(i % 37) for i in range(500)] + [None, float("nan"), 3.0, 3.0]
    b = [float(i) * 0.5 - 40 for i in range(501)] + [7.0] * 2 + [None]
    rows = [(x, y) for x, y in zip(a, b)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(5)
    got = exact_medians(df, ["a", "b"], band_max=band_max)
    assert got["a"] == _median_of([r[0] for r in rows])
    assert got["b"] == _median_of([r[1] for r in rows])


def test_exact_median_of_no_values_is_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert exact_median(df, "x").first()["x"] is None


@pytest.mark.parametrize("band_max", [1_000_000, 10])
def test_exact_median_with_a_hot_value(spark, band_max):
    # One value holds 40% of the rows and is the median; another column's median falls beside it.
    a = [5.0] * 400 + [float(i) for i in range(-300, 300)]
    b = [5.0] * 400 + [float(i) for i in range(10, 610)]
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double").repartition(4)
    got = exact_medians(df, ["a", "b"], band_max=band_max)
    assert got["a"] == 5.0
    assert got == {"a": _median_of(a), "b": _median_of(b)}


def test_timestamps_without_a_zone_are_utc(spark, scratch):
    row = "1L AS store, 1 AS dept, DATE'2021-01-01' AS date, 1D AS weekly_sales, false AS is_holiday, TIMESTAMP_NTZ'2021-01-08 12:00:00' AS recorded_at"
    spark.sql(f"SELECT {row}").write.parquet(f"{scratch}/feed")
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/New_York")
    for session in (spark, other):
        found = read_sales_feed(session, f"{scratch}/feed").selectExpr("unix_seconds(recorded_at) AS s").first()["s"]
        assert found == dt.datetime(2021, 1, 8, 12, tzinfo=dt.timezone.utc).timestamp()
