"""Faulty planning inputs: counted per store, set apart with their reasons, and planned around.

A forecast row can't be planned if it has no orders or if its store has no usable
productivity.  The guarded run writes such rows apart, plans the rest and accounts for
every store-day of the forecast, so one bad row doesn't stop the plan of all stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.operators import demand as dm
from fleetline.operators import shifts as sh
from fleetline.plans.capacity import DEFAULT_TEMPLATE, write_capacity_plan
from fleetline.session import new_run_dir
from fleetline.sources.tables import Tables, read_forecast, read_productivity, read_shift_templates

#: Why a forecast row can't be planned.
REASONS = ["missing_orders", "no_productivity_row", "null_productivity", "zero_productivity_with_orders"]


def checked_forecast(forecast: DataFrame, productivity: DataFrame) -> DataFrame:
    """Distinct forecast rows with their number of ``copies`` and all ``reasons`` against planning them."""
    target = F.col("potential_utilization")
    stores = productivity.groupBy("warehouse").agg(
        F.bool_or(target.isNull()).alias("null_target"), F.bool_or(target == 0).alias("zero_target"))
    columns = ["warehouse", "date", "hour", "forecasted_orders"]
    rows = dm.by_warehouse(forecast.select(*columns)).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    orders = F.col("forecasted_orders")
    faults = [orders.isNull(), F.col("null_target").isNull(), F.col("null_target"), F.col("zero_target") & (orders > 0)]
    reasons = F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in zip(REASONS, faults)]))
    return rows.join(stores, "warehouse", "left").select(*columns, "copies", reasons.alias("reasons"))


def checked_productivity(productivity: DataFrame) -> DataFrame:
    """Distinct productivity rows with their ``copies`` and ``versions``, the number of distinct rows of their store."""
    rows = productivity.groupBy("warehouse", "city", "potential_utilization").agg(F.count(F.lit(1)).alias("copies"))
    versions = rows.groupBy(F.col("warehouse").alias("store")).agg(F.count(F.lit(1)).alias("versions"))
    return rows.join(versions, F.col("warehouse").eqNullSafe(F.col("store"))).drop("store")


def _counts(checked: DataFrame, table: str, counts: dict[str, F.Column]) -> DataFrame:
    """Counts per store, a row for each that isn't 0."""
    totals = checked.groupBy("warehouse").agg(*[c.cast("long").alias(name) for name, c in counts.items()])
    rows = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("row_count")) for name in counts])
    return totals.select(F.lit(table).alias("source_table"), "warehouse", F.inline(rows)).where(
        F.col("row_count") > 0).select("source_table", "check_name", "warehouse", "row_count")


def input_problems(forecast: DataFrame, productivity: DataFrame) -> DataFrame:
    """What planning will drop, fill with zeros or reject, per table, check and store."""
    days = forecast.select(F.count_distinct("date")).scalar()
    slot = F.when(F.col("hour").between(0, 23), F.struct("date", "hour"))
    repeated = F.sum(F.col("copies") - 1)
    return _counts(checked_forecast(forecast, productivity), "hourly_forecast", {
        "repeated_row": repeated,
        "missing_hour": 24 * F.max(days) - F.count_distinct(slot),
        **{name: F.count_if(F.array_contains("reasons", name)) for name in REASONS},
    }).unionByName(_counts(checked_productivity(productivity), "rider_productivity", {
        "repeated_row": repeated,
        "conflicting_rows": F.count_if(F.col("versions") > 1),
    }))


def write_checked_inputs(forecast: DataFrame, productivity: DataFrame, path: str) -> DataFrame:
    """Write the inputs under ``path`` with what is wrong with them, and return the forecast as written.

    ``forecast`` is split by ``set_apart``, which is true for rows with reasons against
    planning them; ``productivity_problems`` has the stores' repeated and conflicting rows.
    """
    checked = checked_forecast(forecast, productivity).withColumn("set_apart", F.size("reasons") > 0)
    checked.write.mode("overwrite").partitionBy("set_apart").parquet(f"{path}/forecast")
    checked_productivity(productivity).where((F.col("copies") > 1) | (F.col("versions") > 1)).write.mode(
        "overwrite").parquet(f"{path}/productivity_problems")
    return forecast.sparkSession.read.schema(checked.schema).parquet(f"{path}/forecast")


def store_day_account(checked: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows and orders kept and set apart per store and day of the forecast, and the riders planned there.

    ``riders`` is NULL where the plan has no row.
    """
    def totals(apart: bool, name: str) -> list[F.Column]:
        mine = F.col("set_apart") == F.lit(apart)
        orders = F.when(mine, F.coalesce("forecasted_orders", F.lit(0.0))).otherwise(F.lit(0.0))
        return [F.count_if(mine).alias(f"{name}_rows"), F.sum(orders).alias(f"{name}_orders")]

    days = checked.groupBy("warehouse", "date").agg(*totals(False, "kept"), *totals(True, "set_apart"))
    riders = plan.groupBy("warehouse", "date").agg(F.sum("riders").alias("riders"))
    return days.join(riders, ["warehouse", "date"], "left")


def run_guarded_plan(
    spark: SparkSession, forecast_path: str, productivity_path: str, templates_path: str, output_path: str,
    template: str = DEFAULT_TEMPLATE, buffer: float = 1.0, input_fmt: str = "parquet",
) -> DataFrame:
    """Plan all rows that can be planned, set the others apart, and account for every store-day.

    Writes ``checked`` (see :func:`write_checked_inputs`) and ``plan`` under ``output_path``.
    Fails on an invalid template, before anything is written.
    """
    shifts = sh.template_shifts(read_shift_templates(spark, templates_path, input_fmt), template)
    productivity = read_productivity(spark, productivity_path, input_fmt)
    root = output_path.rstrip("/")
    checked = write_checked_inputs(read_forecast(spark, forecast_path, input_fmt), productivity, f"{root}/checked")
    kept = checked.where(~F.col("set_apart"))
    # A folder for each store-day would cost more time than the plan.
    written = write_capacity_plan(kept, productivity, shifts, f"{root}/plan", buffer, split_by_store=False)
    return store_day_account(checked, spark.read.parquet(written["summary"]))


# ---------------------------------------------------------------- published outputs


def planning_input_validation(spark: SparkSession, root: str) -> DataFrame:
    """What the planner will drop, zero-fill or reject, per table, check and store."""
    t = Tables(spark, root)
    return input_problems(t.forecast(), t.productivity())


def guarded_planning_run(spark: SparkSession, root: str) -> DataFrame:
    """Rows and orders kept and set apart per forecast store-day, with the riders planned from the kept ones.

    The run's tables are written to a folder of its own in the shared folder.
    """
    t = Tables(spark, root)
    return run_guarded_plan(spark, t.path("hourly_forecast"), t.path("rider_productivity"), t.path("shift_templates"),
                            new_run_dir(spark, "guarded-plan"))
