"""The sales feed as an append-only log of reduced batches, merged when read.

A batch is reduced to the latest row of each series-week it carries and the
number of records behind it, and appended. Current sales and store-week totals
are computed from all committed batches: a later `recorded_at` wins, record
counts add up. That doesn't depend on how the feed is cut or in which order it
arrives, and a late row never rewrites an old week.

Layout below the root folder:

    batches/stream=<id>/batch=<number>/attempt=<id>/part-*.parquet
    commits/<id>/part-*.parquet     one row: stream, batch, attempt

A batch counts once its commit is written. What an attempt left that failed
before is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierforecast.operators.feed import SALES_KEY, reject_null_keys
from hierforecast.sources.schemas import SALES_FEED

_VALUES = [f for f in SALES_FEED.fieldNames() if f not in SALES_KEY]
_BATCH = "stream string, batch long, attempt string"


def _reduce(rows: DataFrame, records) -> DataFrame:
    latest = F.max_by(F.struct(*_VALUES), "recorded_at").alias("latest")
    return rows.groupBy(*SALES_KEY).agg(latest, F.sum(records).alias("n_records")).select(*SALES_KEY, "latest.*", "n_records")


class FeedLog:
    """Feed batches of any number of streams, each applied once."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{path}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)  # nothing committed yet

    def _commits(self) -> DataFrame:
        # Two commits of one batch can only come from two runs of one stream at a time; the first by name counts.
        return (self._read("commits/*", _BATCH).groupBy("stream", "batch").agg(F.min("attempt").alias("attempt")))

    def committed(self, stream: str, batch: int) -> bool:
        return not self._commits().where((F.col("stream") == stream) & (F.col("batch") == batch)).isEmpty()

    def append(self, feed: DataFrame, stream: str, batch: int) -> None:
        """Add a batch of feed rows; one that is already in the log changes nothing."""
        if self.committed(stream, batch):
            return
        attempt = uuid.uuid4().hex
        rows = reject_null_keys(feed.select(*SALES_FEED.fieldNames()))
        _reduce(rows, F.lit(1)).write.parquet(f"{self.root}/batches/stream={stream}/batch={batch}/attempt={attempt}")
        self.spark.createDataFrame([(stream, batch, attempt)], _BATCH).coalesce(1).write.parquet(f"{self.root}/commits/{attempt}")

    def series_weeks(self) -> DataFrame:
        """The current row of every series-week, with n_records, the feed rows received for it."""
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALES_FEED.fields)
        rows = self._read("batches", f"{fields}, n_records long, {_BATCH}")
        return _reduce(rows.join(self._commits(), ["stream", "batch", "attempt"], "left_semi"), F.col("n_records"))

    def current_sales(self) -> DataFrame:
        """The current row of every series-week."""
        return self.series_weeks().select(*SALES_FEED.fieldNames())

    def store_week_totals(self) -> DataFrame:
        """Per store and week the sum of current sales (NULLs skipped), the series and the records received."""
        return (self.series_weeks().groupBy("store", "date")
                .agg(F.sum("weekly_sales").alias("total_sales"), F.count("*").alias("n_series"), F.sum("n_records").alias("n_records")))
