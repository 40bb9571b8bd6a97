"""The common holdout cutoff and the train / test split."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierforecast.spec import HOLDOUT_WEEKS, TIME


class NotEnoughWeeks(ValueError):
    """Fewer distinct weeks than the holdout needs, so no training week remains."""


def holdout_cutoff(df: DataFrame, periods: int = HOLDOUT_WEEKS, time: str = TIME) -> dt.date:
    """The `periods`-th latest distinct date: one cutoff for all series.

    Distinct dates are reduced with a partial aggregate and only the latest
    `periods + 1` reach the driver. With `periods` or fewer distinct dates no
    training date remains, which is an error.
    """
    latest = (df.select(time).distinct().orderBy(F.col(time).desc())
                .limit(periods + 1).collect())
    if len(latest) <= periods:
        raise NotEnoughWeeks(f"need more than {periods} distinct dates, found {len(latest)}")
    return latest[periods - 1][time]


def holdout_split(df: DataFrame, cutoff: dt.date, time: str = TIME) -> tuple[DataFrame, DataFrame]:
    """(train, test): train is date < cutoff, test is date >= cutoff.

    The cutoff is a literal, so both filters reach the parquet scan.
    """
    c = F.lit(cutoff).cast("date")
    return df.where(F.col(time) < c), df.where(F.col(time) >= c)


def label_split(df: DataFrame, cutoff: dt.date, time: str = TIME) -> DataFrame:
    """Adds split = 'train' before the cutoff, else 'test'."""
    c = F.lit(cutoff).cast("date")
    return df.withColumn("split", F.when(F.col(time) < c, F.lit("train")).otherwise(F.lit("test")))
