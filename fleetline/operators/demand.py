"""Hourly rider demand: dense forecasts, required riders and demand profiles.

The planning pipeline is keyed by warehouse.  ``zero_filled_forecast``
hash-partitions the forecast by warehouse once; every later join and
aggregation on (warehouse, ...) reuses that partitioning, so the forecast is
shuffled a single time.  A store has at most days x 24 slots, so no store can
overload a task, and repeated rows are removed inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOURS_PER_DAY = 24


def by_warehouse(df: DataFrame) -> DataFrame:
    """Hash-partition by warehouse, the key every planning step groups on.

    The partition count is pinned to the session's shuffle partitions: the
    planning rows are few bytes but much CPU (the exact search), so adaptive
    coalescing by size would squeeze the solver into a handful of tasks.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, "warehouse")


def forecast_slots(forecast: DataFrame) -> DataFrame:
    """One row per (warehouse, date, hour) slot; repeated identical rows count once."""
    return (
        by_warehouse(forecast.select("warehouse", "date", "hour", "forecasted_orders"))
        .groupBy("warehouse", "date", "hour")
        .agg(F.max("forecasted_orders").alias("forecasted_orders"))
    )


def forecast_days(forecast: DataFrame):
    """The distinct dates of ``forecast`` as one sorted array: one entry per calendar day, however many stores."""
    return forecast.select(F.array_sort(F.collect_set("date")).alias("days")).scalar()


def zero_filled_forecast(forecast: DataFrame) -> DataFrame:
    """Every store x every forecast day x hours 0-23; 0.0 orders where no row exists.

    ``filled`` is true exactly for slots that had no forecast row.  NULL or NaN
    orders stay NULL.
    """
    slots = forecast_slots(forecast).withColumn("filled", F.lit(False))
    # The store list is reduced on the map side (one row per store and task)
    # before its shuffle, which lands in the same warehouse partitioning.
    grid = (
        forecast.select("warehouse")
        .distinct()
        .select("warehouse", F.explode(forecast_days(forecast)).alias("date"))
        .select("warehouse", "date", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))).alias("hour"))
    )
    return grid.join(slots, ["warehouse", "date", "hour"], "left").select(
        "warehouse",
        "date",
        "hour",
        F.when(F.col("filled").isNull(), F.lit(0.0))
        .otherwise(F.col("forecasted_orders"))
        .alias("forecasted_orders"),
        F.col("filled").isNull().alias("filled"),
    )


def productivity_targets(productivity: DataFrame) -> DataFrame:
    """One productivity row per warehouse; identical repeated rows count once."""
    return productivity.select("warehouse", "potential_utilization").distinct()


def attach_utilization(forecast: DataFrame, productivity: DataFrame) -> DataFrame:
    """Inner join on exact warehouse text; stores without a productivity row vanish."""
    return forecast.join(productivity_targets(productivity), "warehouse", "inner")


def riders_at_buffer(df: DataFrame, buffer=None) -> DataFrame:
    """Required riders for rows with orders and productivity, at ``buffer`` or a ``buffer`` column.

    ``ceil((orders / productivity) / buffer)`` in doubles, in that order.  Rows
    with NULL orders or productivity are dropped, as are 0 orders over 0
    productivity; positive orders over 0 productivity fail the job.
    """
    orders = F.col("forecasted_orders")
    util = F.col("potential_utilization")
    buf = F.col("buffer") if buffer is None else F.lit(float(buffer))
    riders = F.when(
        (util == F.lit(0.0)) & (orders > F.lit(0.0)),
        F.raise_error(
            F.concat(
                F.lit("positive orders with zero productivity at "),
                F.col("warehouse"), F.lit(" "), F.col("date").cast("string"),
                F.lit(" hour "), F.col("hour").cast("string"),
            )
        ),
    ).otherwise(F.ceil(F.try_divide(F.try_divide(orders, util), buf)).cast("long"))
    keep = [c for c in df.columns if c not in ("riders",)]
    return drop_unplannable(df).select(*keep, riders.alias("riders"))


def drop_unplannable(df: DataFrame) -> DataFrame:
    """Drop rows without orders or productivity, and 0 orders over 0 productivity."""
    orders = F.col("forecasted_orders")
    util = F.col("potential_utilization")
    return df.where(orders.isNotNull() & util.isNotNull()).where(~((orders == F.lit(0.0)) & (util == F.lit(0.0))))


def distinct_keys(demand: DataFrame, column: str) -> DataFrame:
    """The distinct values of one key column (warehouses, or dates)."""
    return demand.select(column).distinct()


def required_riders(forecast: DataFrame, productivity: DataFrame, buffer: float = 1.0) -> DataFrame:
    """Riders needed per (warehouse, date, hour) from a zero-filled forecast."""
    if not buffer > 0:
        raise ValueError("buffer must be positive")
    joined = attach_utilization(forecast, productivity).select(
        "warehouse", "date", "hour", "forecasted_orders", "potential_utilization"
    )
    return riders_at_buffer(joined, buffer)


def select_demand(demand: DataFrame, warehouses=None, dates=None) -> DataFrame:
    """Keep the planning columns for the chosen warehouses and dates (all when None)."""
    out = demand.select("date", "hour", "warehouse", "forecasted_orders", "riders")
    if warehouses is not None:
        out = out.where(F.col("warehouse").isin(list(warehouses)))
    if dates is not None:
        out = out.where(F.col("date").isin(list(dates)))
    return out


def planning_grid(demand: DataFrame) -> DataFrame:
    """Every warehouse paired with every date of the demand, with its demand totals.

    A store's days wait in one map, so pairing it with all dates needs no join.
    """
    totals = F.struct(F.count(F.lit(1)).cast("int").alias("hours"), F.sum("riders").cast("long").alias("riders"))
    stores = demand.groupBy("warehouse", "date").agg(totals.alias("totals")).groupBy("warehouse").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "totals"))).alias("days"))
    own = F.try_element_at("days", F.col("date"))
    return stores.select("warehouse", "days", F.explode(forecast_days(demand)).alias("date")).select(
        "warehouse",
        "date",
        F.coalesce(own["hours"], F.lit(0)).alias("demand_hours"),
        F.coalesce(own["riders"], F.lit(0).cast("long")).alias("rider_hours"),
    )


def peak_hour_demand(demand: DataFrame) -> DataFrame:
    """Per store-day: peak riders, the earliest hour reaching it, rider-hours and orders."""
    return demand.groupBy("warehouse", "date").agg(
        F.max("riders").alias("peak_riders"),
        F.min_by("hour", F.struct(-F.col("riders"), F.col("hour"))).alias("peak_hour"),
        F.sum("riders").cast("long").alias("rider_hours"),
        F.sum("forecasted_orders").alias("orders"),
    )


def hourly_need_profile(demand: DataFrame) -> DataFrame:
    """Per store and hour of day: days seen, mean and peak riders, weekend mean."""
    weekend = F.dayofweek("date").isin(1, 7)
    return demand.groupBy("warehouse", "hour").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("riders").cast("double")).alias("avg_riders"),
        F.max("riders").alias("max_riders"),
        F.avg(F.when(weekend, F.col("riders").cast("double"))).alias("weekend_avg_riders"),
    )
