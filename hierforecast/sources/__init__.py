"""Readers and writers with declared schemas."""

from hierforecast.sources.readers import (
    read_covariates,
    read_forecast_panel,
    read_holidays,
    read_sales_feed,
    read_stores,
    read_table,
    table_path,
)
from hierforecast.sources.writers import read_report_csv, write_report_csv, write_table

__all__ = [
    "read_covariates", "read_forecast_panel", "read_holidays", "read_sales_feed", "read_stores",
    "read_table", "table_path", "read_report_csv", "write_table",
]
