"""Running the sales feed as a stream into a feed log."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame

from hierforecast.streaming.feed_log import FeedLog


def run_feed_stream(feed: DataFrame, log: FeedLog, checkpoint: str, processing_time: str | None = None):
    """Append a streaming feed to `log`, micro-batch by micro-batch, and return the query.

    Progress is kept at `checkpoint`. A micro-batch delivered again after a
    stop is known by the stream's id and its number and is not applied twice.
    The id belongs to the checkpoint: other sources, or one that starts over
    with a new checkpoint, never hide each other's batches. By default the
    stream ends once it has read what is there; with `processing_time` it runs on.
    """
    started, stream = threading.Event(), []

    def each(batch: DataFrame, number: int) -> None:
        started.wait()
        log.append(batch, stream[0], number)

    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    query = feed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    stream.append(query.id)
    started.set()
    if not processing_time:
        query.awaitTermination()
    return query
