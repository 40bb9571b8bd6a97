"""Loading the input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hierforecast.operators.feed import current_sales, reject_null_keys
from hierforecast.operators.split import holdout_cutoff, holdout_split
from hierforecast.session import apply_recommended_conf, fresh_dir
from hierforecast.sources.readers import (
    read_covariates,
    read_forecast_panel,
    read_holidays,
    read_sales_feed,
    read_stores,
    table_path,
)
from hierforecast.sources.writers import write_table
from hierforecast.spec import KEYS


def sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    apply_recommended_conf(spark)
    return read_sales_feed(spark, table_path(folder, "weekly_sales"))


def current_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The current row of every series-week with a complete key.

    Rows are dealt by series first, so that a task holds the series-weeks of its
    own series only, not of all the files it reads.
    """
    return current_sales(reject_null_keys(sales_feed(spark, folder)).repartition(*KEYS))


def stores(spark: SparkSession, folder: str) -> DataFrame:
    return read_stores(spark, table_path(folder, "stores"))


def covariates(spark: SparkSession, folder: str) -> DataFrame:
    return read_covariates(spark, table_path(folder, "covariates"))


def holidays(spark: SparkSession, folder: str) -> DataFrame:
    return read_holidays(spark, table_path(folder, "holidays"))


def forecast_panel(spark: SparkSession, folder: str) -> DataFrame:
    apply_recommended_conf(spark)
    return read_forecast_panel(spark, table_path(folder, "forecast_panel"))


def import_csv(spark: SparkSession, csv_folder: str, calendar: DataFrame, out_dir: str | None = None) -> str:
    """Store a chain's CSV files as the tables that jobs read, and return their folder.

    `csv_folder` holds weekly_sales.csv, stores.csv and covariates.csv, each a
    file or a folder of parts; `calendar` has the rows of `holidays`.
    """
    apply_recommended_conf(spark)
    out = out_dir or fresh_dir(spark, "from_csv")
    for name, read in (("weekly_sales", read_sales_feed), ("stores", read_stores), ("covariates", read_covariates)):
        write_table(read(spark, f"{csv_folder.rstrip('/')}/{name}.csv", fmt="csv"), table_path(out, name))
    write_table(calendar, table_path(out, "holidays"))
    return out


def forecast_split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) of the delivered forecasts at their 12th-latest distinct date."""
    fp = forecast_panel(spark, folder)
    return holdout_split(fp, holdout_cutoff(fp))
