"""The size-checked broadcast: a side is broadcast only below its row bound."""

import contextlib
import io

from hierforecast.operators.joins import broadcast_if_small


def _physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_broadcast_only_below_the_row_bound(spark):
    small = spark.range(5).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Without the automatic size rule, only an explicit mark can broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert broadcast_if_small(small, max_rows=4) is small
        unmarked = big.join(broadcast_if_small(small, max_rows=4), "k")
        assert "BroadcastHashJoin" not in _physical_plan(unmarked)
        marked = big.join(broadcast_if_small(small, max_rows=5), "k")
        assert "BroadcastHashJoin" in _physical_plan(marked)
        assert marked.count() == 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
