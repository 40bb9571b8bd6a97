"""Scores of delivered forecasts, kept as streaming state while sales arrive.

Spark holds one state for each store and week: the current sales of its
forecast series. A late row or a correction changes that state and sends the
store-week's score anew, with a higher version; nothing else is worked out again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from hierforecast.spec import KEYS, TIME

_STATE = "version long, dept array<int>, recorded array<long>, sales array<double>, forecast array<double>"
_VALUES = ["dept", "recorded", "sales", "forecast"]
SCORES = f"store long, {TIME} date, version long, n_scored long, total_sales double, total_forecast double, mae double"


class ScoreKeeper(StatefulProcessor):
    """Keeps the latest sales of each series of a store-week and scores them against their forecasts."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState("store_week", _STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        parts, version = [r[_VALUES] for r in rows], 0
        if self._state.exists():
            version, *known = self._state.get()
            parts.insert(0, pd.DataFrame(dict(zip(_VALUES, map(list, known), strict=True))))
        series = pd.concat(parts, ignore_index=True).astype({"sales": float, "forecast": float})
        series = series.sort_values("recorded", kind="stable").drop_duplicates("dept", keep="last").sort_values("dept")
        self._state.update((version + 1, *[series[c].tolist() for c in _VALUES]))
        scored = series[series["sales"].notna()]
        error = np.abs(scored["sales"] - scored["forecast"])
        total = lambda values: values.sum() if len(values) else None
        yield pd.DataFrame({"store": [key[0]], TIME: [key[1]], "version": [version + 1], "n_scored": [len(scored)],
                            "total_sales": [total(scored["sales"])], "total_forecast": [total(scored["forecast"])],
                            "mae": [error.mean() if len(scored) else None]})

    def close(self) -> None:
        pass


def monitor_forecasts(feed: DataFrame, forecasts: DataFrame, scores: str, checkpoint: str, processing_time: str | None = None):
    """Score `forecasts` (store, dept, date, base_forecast) against a streaming sales feed and return the query.

    Scores are appended to the table at `scores`, progress is kept at
    `checkpoint`. The state needs a RocksDB state store. By default the stream
    ends once it has read what is there; with `processing_time` it runs on.
    """
    rows = (feed.join(forecasts.select(*KEYS, TIME, "base_forecast"), [*KEYS, TIME])
            .select("store", TIME, "dept", F.unix_micros("recorded_at").alias("recorded"), F.col("weekly_sales").alias("sales"),
                    F.col("base_forecast").alias("forecast")))
    scored = rows.groupBy("store", TIME).transformWithStateInPandas(ScoreKeeper(), SCORES, "append", "none")
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    query = (scored.writeStream.format("parquet").outputMode("append").option("path", scores)
             .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    if not processing_time:
        query.awaitTermination()
    return query


def latest_scores(scores: DataFrame) -> DataFrame:
    """The last version of every store-week's score."""
    values = ["n_scored", "total_sales", "total_forecast", "mae"]
    return scores.groupBy("store", TIME).agg(F.max_by(F.struct(*values), "version").alias("last")).select("store", TIME, "last.*")
