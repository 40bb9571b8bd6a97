"""Intermediate tables of a job, written once and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierforecast.session import fresh_dir


class Stages:
    """A new folder in shared storage for one run's intermediate tables.

    What is read back from it survives the loss of executors, and later plans
    start from a table whose size is known.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.path = fresh_dir(spark, name)
        self._count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self._count += 1
        df.write.parquet(path := f"{self.path}/{self._count}")
        return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_rows(df: DataFrame, column: str, most: int) -> DataFrame:
    """All rows if they are at most `most`, else about that many, picked by a hash of `column`."""
    n = df.count()
    return df if n <= most else df.where(F.pmod(F.xxhash64(column), F.lit(1_000_000)) < int(1e6 * most / n))
