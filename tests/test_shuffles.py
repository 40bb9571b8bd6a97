"""How often plans deal out the sales feed: large panels must not be shuffled again and again."""

from hierforecast.operators import clean
from hierforecast.operators.clean import clean_panel
from hierforecast.operators.feed import sales_corrections
from hierforecast.plans import tables


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_feed_rows_are_dealt_before_they_are_grouped(spark, sf0001):
    for df in (tables.current_feed(spark, sf0001), sales_corrections(tables.sales_feed(spark, sf0001))):
        plan = _plan(df)
        dealt = [k for k, line in enumerate(plan) if "Exchange" in line]
        grouped = [k for k, line in enumerate(plan) if "HashAggregate" in line]
        assert len(dealt) == 1 and max(grouped) < dealt[0]


def test_larger_feeds_are_dealt_over_more_tasks(spark, sf0001, monkeypatch):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    feed = clean.add_block(tables.sales_feed(spark, sf0001))
    rows = feed.count()
    assert clean._by_block(feed, rows).rdd.getNumPartitions() <= usual
    assert clean._by_block(feed, rows // (3 * usual)).rdd.getNumPartitions() >= 3 * usual
    joined = lambda: clean_panel(tables.sales_feed(spark, sf0001), *(t(spark, sf0001) for t in (tables.stores, tables.covariates, tables.holidays)),
                                 latest_by="recorded_at")
    expected = joined()
    monkeypatch.setattr(clean._by_block, "__defaults__", (rows // (3 * usual),))
    assert joined().exceptAll(expected).isEmpty() and expected.exceptAll(joined()).isEmpty()


def test_large_stores_need_no_second_panel(spark, sf0001, monkeypatch):
    feed = tables.sales_feed(spark, sf0001)
    build = lambda: clean_panel(feed, *(t(spark, sf0001) for t in (tables.stores, tables.covariates, tables.holidays)), latest_by="recorded_at").drop(clean.BLOCK)
    expected = build()
    monkeypatch.setattr(clean.add_block, "__defaults__", ("dept", 20))  # every store has several blocks
    panel = build()
    # Only the panel itself groups rows by series and week, before and after its one exchange.
    assert sum("HashAggregate(keys=[store" in line and "dept#" in line.split("functions=")[0] for line in _plan(panel)) == 2
    assert panel.exceptAll(expected).isEmpty() and expected.exceptAll(panel).isEmpty()
