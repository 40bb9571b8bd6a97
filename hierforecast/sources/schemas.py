"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SALES_FEED = StructType([
    StructField("store", LongType()),
    StructField("dept", IntegerType()),
    StructField("date", DateType()),
    StructField("weekly_sales", DoubleType()),
    StructField("is_holiday", BooleanType()),
    StructField("recorded_at", TimestampType()),
])

STORES = StructType([
    StructField("store", LongType()),
    StructField("store_type", StringType()),
    StructField("store_size", IntegerType()),
])

# The covariate columns the model uses; a file's own holiday flag is not read.
COVARIATES = StructType(
    [StructField("store", LongType()), StructField("date", DateType())]
    + [StructField(name, DoubleType()) for name in (
        "temperature", "fuel_price", "markdown1", "markdown2", "markdown3",
        "markdown4", "markdown5", "cpi", "unemployment")]
)

HOLIDAYS = StructType([
    StructField("holiday_date", DateType()),
    StructField("holiday_name", StringType()),
])

FORECAST_PANEL = StructType([
    StructField("store", LongType()),
    StructField("dept", IntegerType()),
    StructField("date", DateType()),
    StructField("actual", DoubleType()),
    StructField("base_forecast", DoubleType()),
])
