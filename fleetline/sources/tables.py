"""Readers for the planning and package tables.

Every reader declares its schema instead of inferring it, maps the header
spellings exports are known to use onto one snake_case naming, and turns NaN
into NULL where a numeric column can carry it.  Snapshot and log readers take
the partition values to keep, so that the filter reaches the scan: on a
``ds=/hh=`` partitioned layout Spark prunes directories, on a flat file the
filter becomes a Parquet row-group predicate.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("forecasted_orders", T.DoubleType()),
    ]
)

PRODUCTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("warehouse", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("potential_utilization", T.DoubleType()),
    ]
)

SHIFT_TEMPLATE_SCHEMA = T.StructType(
    [
        T.StructField("template_id", T.StringType()),
        T.StructField("shift_no", T.IntegerType()),
        T.StructField("hours", T.StringType()),
    ]
)

WAGE_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("shift_hours", T.IntegerType()),
        T.StructField("hourly_wage", T.DoubleType()),
    ]
)

_PACKAGE_TEXT = [
    "package_id",
    "tracking_number",
    "venture",
    "package_type",
    "origin_type",
    "shipping_type",
    "fulfillment_type",
    "payment_type",
    "courier_name",
    "seller_name",
    "fm_3pl_name",
    "lm_3pl_name",
    "lm_node_name",
    "current_lm_node_name",
    "lvl1_current_status",
    "lvl2_destination_address_name",
    "lvl3_destination_address_name",
]
PACKAGE_TIMESTAMPS = [
    "order_creation_ts",
    "lvl2_in_success_in_sort_center_ts",
    "lvl1_shipped_ts",
    "lvl1_delivered_updated_ts",
    "lvl1_delivery_failed_updated_ts",
    "lvl1_returned_to_shipper_updated_ts",
    "lvl1_on_the_way_back_to_shipper_ts",
]
PACKAGE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in _PACKAGE_TEXT]
    + [
        T.StructField("reship_flag", T.IntegerType()),
        T.StructField("is_pre_apollo", T.IntegerType()),
    ]
    + [T.StructField(c, T.TimestampNTZType()) for c in PACKAGE_TIMESTAMPS]
    + [T.StructField("ds", T.StringType())]
)

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("package_number", T.StringType()),
        T.StructField("business_area", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("ds", T.StringType()),
    ]
)

STATUS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("unit_code", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("venture", T.StringType()),
        T.StructField("create_at", T.TimestampNTZType()),
        T.StructField("remark", T.StringType()),
        T.StructField("ds", T.StringType()),
        T.StructField("hh", T.StringType()),
    ]
)

LEGACY_STATUS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("package_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("venture", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("ds", T.StringType()),
        T.StructField("hh", T.StringType()),
    ]
)

# Header spellings seen in forecast exports, mapped to our names.
FORECAST_HEADERS = {
    "Date": "date",
    "Hour": "hour",
    "Warehouse": "warehouse",
    "ForecastedOrders": "forecasted_orders",
}

# Header spellings seen in productivity exports, including the source's
# misspelt "potenial_utilization", mapped to our names.
PRODUCTIVITY_HEADERS = {
    "Warehouse": "warehouse",
    "City": "city",
    "PotentialUtilization": "potential_utilization",
    "potenial_utilization": "potential_utilization",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables: ``name.parquet`` or ``name/``."""
    flat = os.path.join(root, f"{name}.parquet")
    if os.path.exists(flat) or "://" in root:
        return flat
    folder = os.path.join(root, name)
    return folder if os.path.exists(folder) else flat


def nan_to_null(column: Column | str) -> Column:
    """NULL for NaN, the value otherwise."""
    c = F.col(column) if isinstance(column, str) else column
    return F.nanvl(c, F.lit(None).cast("double"))


def _source_columns(spark: SparkSession, path: str, fmt: str) -> list[str]:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    return reader.load(path).columns


def normalize_columns(df: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Rename the known alternative headers; names not listed stay as they are."""
    present = {old: new for old, new in headers.items() if old in df.columns and new not in df.columns}
    return df.withColumnsRenamed(present) if present else df


def _read_declared(
    spark: SparkSession, path: str, fmt: str, schema: T.StructType, headers: dict[str, str]
) -> DataFrame:
    """Read ``path`` with ``schema`` declared in the file's own header spelling."""
    source = _source_columns(spark, path, fmt)
    reverse = {}
    for old, new in headers.items():
        if old in source and new not in source:
            reverse[new] = old
    declared = T.StructType(
        [T.StructField(reverse.get(f.name, f.name), f.dataType, True) for f in schema.fields]
    )
    missing = [f.name for f in declared.fields if f.name not in source]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    reader = spark.read.format(fmt).schema(declared)
    if fmt == "csv":
        reader = reader.option("header", "true").option("enforceSchema", "false")
    df = reader.load(path)
    return df.withColumnsRenamed({old: new for new, old in reverse.items()}) if reverse else df


def read_forecast(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Hourly order forecasts: date, hour, warehouse, forecasted_orders (NaN as NULL)."""
    df = _read_declared(spark, path, fmt, FORECAST_SCHEMA, FORECAST_HEADERS)
    return df.select(
        "date", "hour", "warehouse", nan_to_null("forecasted_orders").alias("forecasted_orders")
    )


def read_productivity(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Target orders per rider-hour: warehouse, city, potential_utilization (NaN as NULL)."""
    df = _read_declared(spark, path, fmt, PRODUCTIVITY_SCHEMA, PRODUCTIVITY_HEADERS)
    return df.select(
        "warehouse",
        "city",
        nan_to_null("potential_utilization").alias("potential_utilization"),
    )


def read_shift_templates(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Candidate shift lists as typed: template_id, shift_no, hours ('start,end')."""
    return _read_declared(spark, path, fmt, SHIFT_TEMPLATE_SCHEMA, {})


def read_wages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Pay per rider-hour: city, shift_hours (how long the shift lasts), hourly_wage."""
    return _read_declared(spark, path, fmt, WAGE_SCHEMA, {})


def _partition_filter(df: DataFrame, ds: str | None, hh: str | None) -> DataFrame:
    if ds is not None:
        df = df.where(F.col("ds") == F.lit(ds))
    if hh is not None:
        df = df.where(F.col("hh") == F.lit(hh))
    return df


def read_package_snapshot(spark: SparkSession, path: str, ds: str | None = None) -> DataFrame:
    """Daily package snapshot, optionally one ``ds`` partition only."""
    return _partition_filter(spark.read.schema(PACKAGE_SCHEMA).parquet(path), ds, None)


def read_package_items(spark: SparkSession, path: str, ds: str | None = None) -> DataFrame:
    """Order items per package, optionally one ``ds`` partition only."""
    return _partition_filter(spark.read.schema(ITEM_SCHEMA).parquet(path), ds, None)


def read_status_log(
    spark: SparkSession, path: str, ds: str | None = None, hh: str | None = None
) -> DataFrame:
    """Current package status history, optionally one (ds, hh) partition only."""
    return _partition_filter(spark.read.schema(STATUS_LOG_SCHEMA).parquet(path), ds, hh)


def read_legacy_status_log(
    spark: SparkSession, path: str, ds: str | None = None, hh: str | None = None
) -> DataFrame:
    """Older package status history, optionally one (ds, hh) partition only."""
    return _partition_filter(spark.read.schema(LEGACY_STATUS_LOG_SCHEMA).parquet(path), ds, hh)


def read_utilization(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Productivity targets under their planning name (see :func:`read_productivity`)."""
    return read_productivity(spark, path, fmt)


def read_daily_snapshot(spark: SparkSession, path: str, as_of, items: bool = False) -> DataFrame:
    """Last Sunday's partition, for a run on ``as_of``, of the package snapshot or the order items."""
    from fleetline.functions.localtime import week_anchors

    ds = week_anchors(as_of).snapshot_ds
    return read_package_items(spark, path, ds) if items else read_package_snapshot(spark, path, ds)


def read_hourly_snapshot(spark: SparkSession, path: str, as_of, hh: str = "03", legacy: bool = False) -> DataFrame:
    """This Monday's hour-``hh`` partition, for a run on ``as_of``, of either status log."""
    from fleetline.functions.localtime import week_anchors

    ds = week_anchors(as_of).log_ds
    return (read_legacy_status_log if legacy else read_status_log)(spark, path, ds, hh)


class Tables:
    """The tables of one folder, read through the declared readers above."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def forecast(self) -> DataFrame:
        return read_forecast(self.spark, self.path("hourly_forecast"))

    def productivity(self) -> DataFrame:
        return read_productivity(self.spark, self.path("rider_productivity"))

    def shift_templates(self) -> DataFrame:
        return read_shift_templates(self.spark, self.path("shift_templates"))

    def wages(self) -> DataFrame:
        return read_wages(self.spark, self.path("rider_wages"))

    def weekly_packages(self) -> DataFrame:
        return read_package_snapshot(self.spark, self.path("package_snapshot_weekly"))

    def weekly_status_log(self) -> DataFrame:
        return read_status_log(self.spark, self.path("status_log_weekly"))

    def weekly_legacy_status_log(self) -> DataFrame:
        return read_legacy_status_log(self.spark, self.path("legacy_status_log_weekly"))

    def packages(self, ds: str | None = None) -> DataFrame:
        return read_package_snapshot(self.spark, self.path("package_snapshot"), ds)

    def items(self, ds: str | None = None) -> DataFrame:
        return read_package_items(self.spark, self.path("package_items"), ds)

    def status_log(self, ds: str | None = None, hh: str | None = None) -> DataFrame:
        return read_status_log(self.spark, self.path("status_log"), ds, hh)

    def legacy_status_log(self, ds: str | None = None, hh: str | None = None) -> DataFrame:
        return read_legacy_status_log(self.spark, self.path("legacy_status_log"), ds, hh)
