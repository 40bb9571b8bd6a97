"""Jobs that maintain current sales and store-week totals from the feed read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierforecast.plans import tables
from hierforecast.plans.feed import CURRENT_SALES_CTE
from hierforecast.session import RECOMMENDED_CONF, apply_recommended_conf, fresh_dir
from hierforecast.sources.readers import read_forecast_panel, read_sales_feed, table_path
from hierforecast.sources.schemas import SALES_FEED
from hierforecast.spec import TIME
from hierforecast.streaming import FeedLog, run_feed_stream
from hierforecast.streaming.monitor import SCORES, latest_scores, monitor_forecasts

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales feed in `source`, a parquet file or a folder of them, as a stream.

    What is there is validated first: a missing or mistyped column is an error.
    New files that arrive in the folder are picked up by later micro-batches.
    """
    read_sales_feed(spark, source)
    folder, _, name = source.rstrip("/").rpartition("/")
    # A stream source reads folders and patterns only; the brackets make a pattern that matches just this name.
    exact = f"{folder}/[{name[0]}]{name[1:]}"
    reader = spark.readStream.schema(SALES_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact)


def _streamed(spark: SparkSession, folder: str, name: str, out_dir: str | None, max_files_per_trigger: int | None) -> FeedLog:
    apply_recommended_conf(spark)
    out = out_dir or fresh_dir(spark, name)
    log = FeedLog(spark, f"{out}/log")
    run_feed_stream(feed_stream(spark, table_path(folder, "weekly_sales"), max_files_per_trigger), log, f"{out}/checkpoint")
    return log


def sales_feed_upsert(spark: SparkSession, folder: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the feed, micro-batch by micro-batch, into current sales; return them."""
    return _streamed(spark, folder, "sales_feed_upsert", out_dir, max_files_per_trigger).current_sales()


SALES_FEED_UPSERT_SQL = f"WITH {CURRENT_SALES_CTE} SELECT * FROM current_sales"


def store_week_totals_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain store-week totals of current sales from the feed stream; return the final table."""
    return _streamed(spark, folder, "store_week_totals", out_dir, max_files_per_trigger).store_week_totals()


STORE_WEEK_TOTALS_STREAM_SQL = f"""
WITH {CURRENT_SALES_CTE},
cur AS (SELECT store, date, sum(weekly_sales) AS total_sales, count(*) AS n_series
        FROM current_sales GROUP BY store, date),
rec AS (SELECT store, date, count(*) AS n_records FROM weekly_sales
        WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL GROUP BY store, date)
SELECT cur.store, cur.date, cur.total_sales, cur.n_series, rec.n_records
FROM cur JOIN rec ON cur.store = rec.store AND cur.date = rec.date"""


def forecast_monitor_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Score delivered forecasts per store and week while the sales feed streams in; return the final scores.

    One row for each store and week with forecasts: store, date, n_forecasts,
    n_scored, total_sales, total_forecast and mae, the last three over the
    forecasts whose sales are known. Run again with the same `out_dir`, the
    stream goes on where it stopped.
    """
    out = out_dir or fresh_dir(spark, "forecast_monitor")
    stream = spark.newSession()  # the state store is chosen for this stream only
    for key, value in {**RECOMMENDED_CONF, "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
                       "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}.items():
        stream.conf.set(key, value)
    feed = feed_stream(stream, table_path(folder, "weekly_sales"), max_files_per_trigger)
    monitor_forecasts(feed, read_forecast_panel(stream, table_path(folder, "forecast_panel")), f"{out}/scores", f"{out}/checkpoint")
    weeks = tables.forecast_panel(spark, folder).groupBy("store", TIME).agg(F.count("*").alias("n_forecasts"))
    scores = latest_scores(spark.read.schema(SCORES).parquet(f"{out}/scores"))
    return weeks.join(scores, ["store", TIME], "left").select(
        "store", TIME, "n_forecasts", F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "total_sales", "total_forecast", "mae")


FORECAST_MONITOR_STREAM_SQL = f"""
WITH {CURRENT_SALES_CTE},
scored AS (SELECT f.store, f.date, f.base_forecast, s.weekly_sales
           FROM forecast_panel f LEFT JOIN current_sales s USING (store, dept, date))
SELECT store, date, count(*) AS n_forecasts, count(weekly_sales) AS n_scored, sum(weekly_sales) AS total_sales,
       sum(base_forecast) FILTER (WHERE weekly_sales IS NOT NULL) AS total_forecast, avg(abs(weekly_sales - base_forecast)) AS mae
FROM scored GROUP BY store, date"""
