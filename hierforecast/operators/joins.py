"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor on its own merit.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `df` for broadcast only when it has at most `max_rows` rows.

    The check stops reading as soon as `max_rows + 1` rows are found. A larger
    side is returned unmarked and joins by shuffle, where adaptive execution
    can still broadcast it if its measured size turns out small.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
