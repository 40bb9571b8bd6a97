"""Writers for stage tables and CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                mode: str = "errorifexists") -> DataFrame:
    """Persist a stage as parquet and return the table read back from storage.

    By default an existing folder is an error rather than replaced, so a job
    never deletes data it did not write in the same run.

    Reading the written table back cuts the lineage, so later stages and
    retried tasks start from stored data instead of recomputing the stage.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def write_report_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a report as one CSV folder with a header line; an existing folder is an error.

    Small reports go to one file; large ones (`single_file=False`) keep one
    file per partition. Doubles are written in their shortest exact form, so
    they read back to the same values.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists").option("header", True)
       .option("nullValue", "").option("emptyValue", "").csv(path))


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by write_report_csv back under its schema; empty cells are NULL."""
    return spark.read.option("header", True).option("nullValue", "").schema(schema).csv(path)
