"""Merging the sales feed batch by batch: corrections, copies, late rows, restarts."""

import datetime as dt
import os
import shutil

import pyspark.sql.functions as F
import pytest

from hierforecast.plans.streams import (
    SALES_FEED_UPSERT_SQL,
    STORE_WEEK_TOTALS_STREAM_SQL,
    feed_stream,
)
from hierforecast.sources.schemas import SALES_FEED
from hierforecast.streaming import FeedLog, run_feed_stream
from tests.oracle import compare, duckdb_result

D1, D2 = dt.date(2021, 3, 5), dt.date(2021, 3, 12)
T0, T1, T2, T3 = (dt.datetime(2021, 3, d, 12, 0) for d in (1, 8, 15, 22))

# Invented feed rows: an exact copy, a NULL sale, a later correction and a
# late row that is older than the row it arrives after.
BATCH_A = [(1, 1, D1, 10.0, False, T1), (1, 1, D1, 10.0, False, T1), (1, 2, D1, None, False, T1)]
BATCH_B = [(1, 1, D1, 12.0, False, T3), (1, 1, D1, 9.0, False, T0), (2, 5, D2, 7.5, True, T2)]

EXPECTED_CURRENT = {(1, 1, D1): 12.0, (1, 2, D1): None, (2, 5, D2): 7.5}
EXPECTED_TOTALS = {(1, D1): (12.0, 2, 5), (2, D2): (7.5, 1, 1)}


def _frame(spark, rows):
    return spark.createDataFrame(rows, SALES_FEED)


def _current(df):
    return {(r.store, r.dept, r.date): r.weekly_sales for r in df.collect()}


def _totals(df):
    return {(r.store, r.date): (r.total_sales, r.n_series, r.n_records) for r in df.collect()}


@pytest.mark.parametrize("cut", [1, 2, 3, 6])
@pytest.mark.parametrize("rows", [BATCH_A + BATCH_B, BATCH_B + BATCH_A])
def test_result_does_not_depend_on_batches_or_their_order(spark, scratch, rows, cut):
    log = FeedLog(spark, f"{scratch}/t")
    assert log.current_sales().isEmpty()
    for number, start in enumerate(range(0, len(rows), cut)):
        for _ in range(2):  # delivered twice, applied once
            log.append(_frame(spark, rows[start:start + cut]), "s", number)
    assert _current(log.current_sales()) == EXPECTED_CURRENT
    assert _totals(log.store_week_totals()) == EXPECTED_TOTALS


def test_all_null_week_total_is_null(spark, scratch):
    log = FeedLog(spark, f"{scratch}/t")
    log.append(_frame(spark, [(3, 1, D1, None, False, T1), (3, 2, D1, None, None, T1)]), "s", 0)
    assert _totals(log.store_week_totals()) == {(3, D1): (None, 2, 2)}


def test_two_sources_with_their_own_checkpoints_both_arrive(spark, scratch):
    log = FeedLog(spark, f"{scratch}/log")
    for name, rows in (("a", BATCH_A), ("b", BATCH_B)):
        _frame(spark, rows).write.parquet(f"{scratch}/{name}")
        run_feed_stream(feed_stream(spark, f"{scratch}/{name}"), log, f"{scratch}/checkpoint-{name}")
    assert _totals(log.store_week_totals()) == EXPECTED_TOTALS


def test_reads_only_the_named_feed_and_validates_it(spark, scratch):
    _frame(spark, BATCH_A).write.parquet(f"{scratch}/feed.parquet")
    _frame(spark, BATCH_B).write.parquet(f"{scratch}/feed.parquet.old")
    log = FeedLog(spark, f"{scratch}/log")
    run_feed_stream(feed_stream(spark, f"{scratch}/feed.parquet"), log, f"{scratch}/checkpoint")
    assert log.store_week_totals().agg(F.sum("n_records")).first()[0] == len(BATCH_A)
    _frame(spark, BATCH_A).drop("weekly_sales").write.parquet(f"{scratch}/short")
    with pytest.raises(Exception, match="weekly_sales"):
        feed_stream(spark, f"{scratch}/short")


def _split_feed(spark, folder, out, parts):
    """The feed written as `parts` files with rows spread across them at random."""
    feed = spark.read.parquet(f"{folder}/weekly_sales.parquet")
    bucket = F.pmod(F.xxhash64(*feed.columns), F.lit(parts))
    paths = []
    for k in range(parts):
        path = f"{out}/feed/part-{k}"
        feed.where(bucket == k).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, into, names):
    """Deliver split feed files into the watched folder."""
    for p, name in zip(paths, names):
        for f in [f for f in os.listdir(p) if f.endswith(".parquet")]:
            shutil.copy(f"{p}/{f}", f"{into}/{name}.parquet")


def test_stream_restart_applies_each_file_once(spark, sf0001, scratch):
    paths = _split_feed(spark, sf0001, scratch, 4)
    source = f"{scratch}/incoming"
    os.makedirs(source)
    log = FeedLog(spark, f"{scratch}/log")
    run = lambda: run_feed_stream(feed_stream(spark, source, 1), log, f"{scratch}/checkpoint")

    _stage(paths[:2], source, ["f0", "f1"])
    run()
    # A stop, then new files and a restart from the same checkpoint.
    _stage(paths[2:], source, ["f2", "f3"])
    run()
    # A restart with nothing new changes nothing.
    run()

    compare(log.store_week_totals(), sf0001, STORE_WEEK_TOTALS_STREAM_SQL)
    compare(log.current_sales(), sf0001, SALES_FEED_UPSERT_SQL)
