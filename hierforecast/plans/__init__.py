"""Runnable jobs and reports over a folder of input tables.

Each public function takes a SparkSession and the folder that holds the
input tables (weekly_sales, stores, covariates, holidays, forecast_panel as
parquet) and returns a DataFrame. Jobs that persist results write below the
session's checkpoint folder unless given an output folder.
"""
