"""Table readers that check the stored schema against a declared one.

Columns are matched by name, never by position. A declared column that is
missing or stored with another type is an error; extra columns are dropped.
Parquet files are checked from their footers before any data is read. CSV
files are read as text with their header and cast by name, with both `NA`
and an empty cell read as NULL. Their column names may lack underscores, and
blanks around text are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType, TimestampNTZType, TimestampType

from hierforecast.functions.numeric import nan_to_null
from hierforecast.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


# Other headers that CSV files use.
CSV_HEADERS = {"store_type": "type", "store_size": "size"}
# Values for columns that a CSV file may lack. Rows recorded at one time don't correct each other.
CSV_DEFAULTS = {"is_holiday": None, "recorded_at": "1970-01-01 00:00:00"}


def table_path(folder: str, name: str) -> str:
    """Location of a named table in a folder of parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _compatible(stored, declared) -> bool:
    if stored == declared:
        return True
    # A zone-less stored timestamp is read as UTC where instants are declared.
    return isinstance(declared, TimestampType) and isinstance(stored, TimestampNTZType)


def _as_declared(col: Column, stored, declared) -> Column:
    if isinstance(stored, TimestampNTZType) and isinstance(declared, TimestampType):
        # Whatever the session's time zone is, it is the one that the cast assumes.
        col = F.convert_timezone(F.lit("UTC"), F.current_timezone(), col)
    return col.cast(declared)


def _validate(stored: StructType, declared: StructType, path: str) -> None:
    by_name = {f.name.lower(): f for f in stored.fields}
    problems = []
    for field in declared.fields:
        got = by_name.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif not _compatible(got.dataType, field.dataType):
            problems.append(f"column {field.name} is {got.dataType.simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def _csv_columns(raw: DataFrame, schema: StructType, path: str) -> list[Column]:
    plain = lambda name: name.lower().replace("_", "")
    by_name = {plain(c): c for c in raw.columns}
    cols, missing = [], []
    for f in schema.fields:
        header = by_name.get(plain(f.name)) or by_name.get(CSV_HEADERS.get(f.name))
        if header:
            cell = F.col(f"`{header}`")
            text = cell if isinstance(f.dataType, StringType) else F.trim(cell)
            value = F.when(~F.trim(cell).isin("", "NA"), text)
        elif f.name in CSV_DEFAULTS:
            value = F.lit(CSV_DEFAULTS[f.name])
        else:
            missing.append(f.name)
            continue
        cols.append(value.cast(f.dataType).alias(f.name))
    if missing:
        raise SchemaMismatch(f"{path}: missing columns {missing}")
    return cols


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
               nan_as_null: bool = False) -> DataFrame:
    """Read a table and project it onto the declared schema, by column name."""
    if fmt == "parquet":
        raw = spark.read.parquet(path)
        _validate(raw.schema, schema, path)
        by_name = {f.name.lower(): f.name for f in raw.schema.fields}
        cols = [_as_declared(F.col(name := by_name[f.name.lower()]), raw.schema[name].dataType, f.dataType).alias(f.name)
                for f in schema.fields]
    elif fmt == "csv":
        raw = spark.read.option("header", True).option("escape", '"').csv(path)
        cols = _csv_columns(raw, schema, path)
    else:
        raise ValueError(f"unsupported format {fmt}")
    df = raw.select(*cols)
    if nan_as_null:
        df = df.select(*[nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, DoubleType)
                         else F.col(f.name) for f in schema.fields])
    return df


def read_sales_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The weekly sales feed, copies and corrections included, values unchanged."""
    return read_table(spark, path, schemas.SALES_FEED, fmt)


def read_stores(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The store dimension: store, store_type, store_size."""
    return read_table(spark, path, schemas.STORES, fmt)


def read_covariates(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Covariates: two keys and nine measures, with NaN read as NULL."""
    return read_table(spark, path, schemas.COVARIATES, fmt, nan_as_null=True)


def read_holidays(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The holiday calendar as given."""
    return read_table(spark, path, schemas.HOLIDAYS, fmt)


def read_forecast_panel(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Delivered base forecasts with actuals, one row per series-week."""
    return read_table(spark, path, schemas.FORECAST_PANEL, fmt)
