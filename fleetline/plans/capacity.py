"""Capacity plan: hourly forecasts and productivity targets to riders per shift.

The pipeline reads the forecast once, partitions it by warehouse, builds one
row of 24 hourly needs per store-day and solves every store-day inside that
row (see :mod:`fleetline.operators.optimize`).  Summary, details and all the
plan audits are projections of the solved rows, so they add no shuffle.

Functions named after a published output take ``(spark, root)``, where
``root`` is a folder holding the input tables, and return a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.operators import demand as dm
from fleetline.operators import optimize as opt
from fleetline.operators import shifts as sh
from fleetline.operators.shifts import Shift, overlap_hours
from fleetline.plans.stored_plan import replace_dates, store_plan, stored_plan
from fleetline.sources.published import next_run
from fleetline.sources.tables import Tables, read_forecast, read_productivity, read_shift_templates

DEFAULT_TEMPLATE = "three_overlap"
LARGE_TEMPLATE = "peak_four"
DISJOINT_TEMPLATE = "three_even"
SENSITIVITY_BUFFERS = (1.0, 0.9, 0.8)


# ---------------------------------------------------------------- operators


def planning_demand(forecast: DataFrame, productivity: DataFrame, buffer: float = 1.0) -> DataFrame:
    """Required riders per (warehouse, date, hour) of the zero-filled forecast."""
    return dm.required_riders(dm.zero_filled_forecast(forecast), productivity, buffer)


def solve(
    forecast: DataFrame, productivity: DataFrame, shifts: list[Shift], buffer: float = 1.0,
    max_candidates: int = opt.DEFAULT_MAX_CANDIDATES,
) -> DataFrame:
    """Solved store-day rows: hourly needs, D/U per shift, ``x_{i}`` and the objective."""
    needs = opt.day_needs(planning_demand(forecast, productivity, buffer))
    return opt.solve_shift_total(needs, shifts, max_candidates)


def capacity_plan(
    forecast: DataFrame, productivity: DataFrame, shifts: list[Shift], buffer: float = 1.0,
    max_candidates: int = opt.DEFAULT_MAX_CANDIDATES,
) -> DataFrame:
    """Riders per (warehouse, date, shift_no) under the shift-total model."""
    return opt.plan_rows(solve(forecast, productivity, shifts, buffer, max_candidates), shifts)


def plan_summary(solved: DataFrame, shifts: list[Shift]) -> DataFrame:
    """One row per store-day with a ``capacity_shift_{start}_{end}`` column per shift."""
    return solved.select(
        "warehouse", "date", *[F.col(f"x_{s.shift_no}").alias(s.label) for s in shifts]
    )


def plan_details(solved: DataFrame, shifts: list[Shift]) -> DataFrame:
    """Hourly orders and riders with each shift's riders, NULL outside that shift.

    ``solved`` must come from ``day_needs(..., with_orders=True)``; hours
    without a demand row (NULL orders) do not appear.
    """
    hours = solved.select(
        "warehouse", "date", *[f"x_{s.shift_no}" for s in shifts],
        F.inline(F.array(*[
            F.struct(F.lit(h).alias("hour"), F.col(opt.orders_col(h)).alias("forecasted_orders"),
                     F.col(opt.need_col(h)).alias("riders"))
            for h in opt.HOURS
        ])),
    ).where(F.col("forecasted_orders").isNotNull())
    hour = F.col("hour")
    return hours.select(
        "warehouse", "date", "hour", "forecasted_orders", "riders",
        *[F.when(hour.between(s.start, s.end), F.col(f"x_{s.shift_no}")).alias(s.label) for s in shifts],
    )


def requirements_rows(needs: DataFrame, shifts: list[Shift]) -> DataFrame:
    """Per (warehouse, date, shift_no): rider-hours needed and the peak hourly need."""
    req = opt.with_requirements(needs, shifts)
    return req.select(
        "warehouse", "date",
        F.inline(F.array(*[
            F.struct(
                F.lit(s.shift_no).alias("shift_no"),
                F.col(f"need_{s.shift_no}").alias("need_rider_hours"),
                F.col(f"peak_{s.shift_no}").alias("peak_riders"),
            )
            for s in shifts
        ])),
    )


def shift_coverage(solved: DataFrame, shifts: list[Shift]) -> DataFrame:
    """Per shift: rider-hours needed, rider-hours the plan supplies inside it, slack."""
    rows = []
    for i in shifts:
        supplied = sum(
            (F.lit(overlap_hours(i, j)) * F.col(f"x_{j.shift_no}") for j in shifts if overlap_hours(i, j) > 0),
            F.lit(0).cast("long"),
        )
        need = F.col(f"need_{i.shift_no}")
        rows.append(F.struct(
            F.lit(i.shift_no).alias("shift_no"),
            need.alias("need_rider_hours"),
            supplied.alias("supplied_rider_hours"),
            (supplied - need).alias("slack"),
        ))
    return solved.select("warehouse", "date", F.inline(F.array(*rows)))


def hourly_supply(solved: DataFrame, shifts: list[Shift], prefix: str = "x_") -> DataFrame:
    """One row per store-day and hour 0-23 with the need and the riders the plan puts there."""
    return solved.select(
        "warehouse", "date",
        F.inline(F.array(*[
            F.struct(
                F.lit(h).alias("hour"),
                F.col(opt.need_col(h)).alias("required"),
                opt.supplied_at(h, shifts, prefix).alias("supplied"),
                F.lit(any(s.start <= h <= s.end for s in shifts)).alias("in_shift"),
            )
            for h in opt.HOURS
        ])),
    )


def short_hours(shifts: list[Shift], prefix: str = "x_") -> F.Column:
    """Hours inside some shift where the plan supplies fewer riders than needed."""
    covered = [h for h in opt.HOURS if any(s.start <= h <= s.end for s in shifts)]
    return F.expr(" + ".join(f"int({opt.supplied_sql(h, shifts, prefix)} < {opt.need_col(h)})" for h in covered))


# ---------------------------------------------------------------- jobs


def sort_by_hour(details: DataFrame, keys: list[str]) -> DataFrame:
    """Each output's rows together in one task, ordered by store-day and ascending hour."""
    return details.repartition(*keys).sortWithinPartitions("date", "warehouse", "hour")


def write_plan_details(details: DataFrame, path: str, fmt: str = "parquet", split_by_store: bool = True) -> None:
    """One output per date, split by store, rows ascending by hour.

    With many stores, ``split_by_store=False`` writes one folder per date, whose files
    follow each other in the order of stores.
    """
    if split_by_store:
        rows, keys = sort_by_hour(details, ["date", "warehouse"]), ["date", "warehouse"]
    else:
        order = ["date", "warehouse", "hour"]
        rows, keys = details.repartitionByRange(*order).sortWithinPartitions(*order), ["date"]
    rows.write.mode("overwrite").partitionBy(*keys).format(fmt).save(path)


def run_capacity_plan(
    spark: SparkSession,
    forecast_path: str,
    productivity_path: str,
    templates_path: str,
    output_path: str,
    template: str = DEFAULT_TEMPLATE,
    buffer: float = 1.0,
    fmt: str = "parquet",
    input_fmt: str = "parquet",
    warehouses: list[str] | None = None,
    dates: list | None = None,
) -> dict[str, str]:
    """Plan every store-day and write ``solved``, ``summary`` and ``details`` under ``output_path``.

    ``solved`` (always Parquet) holds the plan's store-day rows; the other two
    are read from it, so the search runs once.  ``warehouses`` and ``dates``
    limit the run to those stores and days.  Every output gets a folder for each
    run, whose paths are returned, and the summary is published last: a run that
    stops midway leaves the old one.  A run replaces the whole summary, so give a
    partial run a path of its own, or use :func:`fleetline.plans.stored_plan.replan`.

    Fails on an invalid template, on positive orders with zero productivity and
    when a store-day has no feasible plan.
    """
    forecast = read_forecast(spark, forecast_path, input_fmt)
    productivity = read_productivity(spark, productivity_path, input_fmt)
    shifts = sh.template_shifts(read_shift_templates(spark, templates_path, input_fmt), template)
    return write_capacity_plan(forecast, productivity, shifts, output_path, buffer, fmt, warehouses, dates)


def write_capacity_plan(
    forecast: DataFrame, productivity: DataFrame, shifts: list[Shift], output_path: str, buffer: float = 1.0,
    fmt: str = "parquet", warehouses: list[str] | None = None, dates: list | None = None, split_by_store: bool = True,
) -> dict[str, str]:
    """Plan the given inputs and write the outputs of :func:`run_capacity_plan`.

    ``split_by_store`` is that of :func:`write_plan_details`.
    """
    demand = dm.select_demand(planning_demand(forecast, productivity, buffer), warehouses, dates)
    spark, root = forecast.sparkSession, output_path.rstrip("/")
    solved_path, details_path = (next_run(spark, f"{root}/{name}") for name in ("solved", "details"))
    opt.solve_shift_total(opt.day_needs(demand, with_orders=True), shifts).write.parquet(solved_path)
    solved = spark.read.parquet(solved_path)
    write_plan_details(plan_details(solved, shifts), details_path, fmt, split_by_store)
    summary_path = store_plan(opt.plan_rows(solved, shifts), f"{root}/summary", fmt)
    return {"solved": solved_path, "summary": summary_path, "details": details_path}


def resume_capacity_plan(
    spark: SparkSession,
    forecast: DataFrame,
    productivity: DataFrame,
    shifts: list[Shift],
    summary_path: str,
    buffer: float = 1.0,
) -> DataFrame:
    """Finish a stopped run: plan and write only the dates not completely in the summary.

    The summary is the long plan partitioned by date.  A date is complete when
    it holds exactly one row for every shift of every store-day with demand on
    that date; this is decided from the store-day rows alone, before any
    search.  Only the other dates are solved, and each replaces its partition
    whole (dynamic partition overwrite), so complete dates are left untouched.
    Returns the summary as read back.
    """
    needs = opt.day_needs(planning_demand(forecast, productivity, buffer))
    k = len(shifts)
    expected = needs.groupBy("date").agg((F.count(F.lit(1)) * F.lit(k)).alias("expected"))
    try:
        written = spark.read.parquet(summary_path).select("warehouse", "date", "shift_no")
    except Exception as err:  # no summary written yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        written = None
    if written is None:
        todo = needs
    else:
        ids = [s.shift_no for s in shifts]
        known = written.where(F.col("shift_no").isin(ids)).join(
            needs.select("warehouse", "date"), ["warehouse", "date"], "left_semi")
        have = known.distinct().groupBy("date").agg(F.count(F.lit(1)).alias("have"))
        rows = written.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
        complete = (
            expected.join(have, "date").join(rows, "date")
            .where((F.col("have") == F.col("expected")) & (F.col("rows") == F.col("expected")))
            .select("date")
        )
        todo = needs.join(complete, "date", "left_anti")
    plan = opt.plan_rows(opt.solve_shift_total(todo, shifts), shifts)
    (plan.repartitionByRange("date", "warehouse").sortWithinPartitions("date", "warehouse", "shift_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(summary_path))
    return spark.read.parquet(summary_path).select("warehouse", "date", "shift_no", "shift_label", "riders")


def _chosen(rows: DataFrame, warehouses: DataFrame | None, dates: list[dt.date] | None) -> DataFrame:
    rows = rows if dates is None else rows.where(F.col("date").isin(dates))
    return rows if warehouses is None else rows.join(warehouses, "warehouse", "left_semi")


def replan(
    spark: SparkSession, forecast: DataFrame, productivity: DataFrame, shifts: list[Shift], location: str,
    warehouses: DataFrame | None = None, dates: list[dt.date] | None = None, buffer: float = 1.0,
) -> DataFrame:
    """Plan the chosen stores and days anew and put them into the stored summary at ``location``.

    ``warehouses`` is a table with a column ``warehouse``; None means all stores, and
    None for ``dates`` all days.  Store-days not chosen keep their rows, and days not
    chosen keep their files.  Returns the whole summary after the run.
    """
    warehouses = None if warehouses is None else warehouses.select("warehouse").distinct()
    demand = _chosen(planning_demand(forecast, productivity, buffer), warehouses, dates)
    new = opt.plan_rows(opt.solve_shift_total(opt.day_needs(demand), shifts), shifts)
    old = _chosen(stored_plan(spark, location), None, dates)
    key = ["warehouse", "date"]
    kept = old.join(_chosen(old, warehouses, None).select(*key).distinct(), key, "left_anti")
    replace_dates(kept.unionByName(new), old, location)
    return stored_plan(spark, location)


# ---------------------------------------------------------------- published outputs


def _inputs(spark: SparkSession, root: str, template: str | None = DEFAULT_TEMPLATE):
    t = Tables(spark, root)
    shifts = sh.template_shifts(t.shift_templates(), template) if template else None
    return t, shifts


def forecast_load(spark: SparkSession, root: str) -> DataFrame:
    """The forecast with a declared schema and one naming."""
    return Tables(spark, root).forecast()


def productivity_load(spark: SparkSession, root: str) -> DataFrame:
    """Productivity targets with a declared schema and one naming."""
    return Tables(spark, root).productivity()


def shift_table(spark: SparkSession, root: str) -> DataFrame:
    """Every template row parsed and validated."""
    return sh.shift_table(Tables(spark, root).shift_templates())


def shift_overlap_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Hours shared by each ordered pair of shifts of every valid template."""
    return sh.shift_overlap_matrix(Tables(spark, root).shift_templates())


def shift_overlap_components(spark: SparkSession, root: str) -> DataFrame:
    """Each valid template's shifts grouped by shared hours."""
    return sh.shift_overlap_components(Tables(spark, root).shift_templates())


def zero_filled_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The dense hourly forecast."""
    return dm.zero_filled_forecast(Tables(spark, root).forecast())


def required_riders(spark: SparkSession, root: str, buffer: float = 1.0) -> DataFrame:
    """Riders needed per store, day and hour."""
    t = Tables(spark, root)
    return planning_demand(t.forecast(), t.productivity(), buffer)


def planning_grid(spark: SparkSession, root: str) -> DataFrame:
    """All store-day pairs with their demand totals."""
    return dm.planning_grid(required_riders(spark, root))


def peak_hour_demand(spark: SparkSession, root: str) -> DataFrame:
    """Each store-day's peak need, its hour, rider-hours and orders."""
    return dm.peak_hour_demand(required_riders(spark, root))


def hourly_need_profile(spark: SparkSession, root: str) -> DataFrame:
    """Typical and peak needs per store and hour of day."""
    return dm.hourly_need_profile(required_riders(spark, root))


def shift_hour_membership(spark: SparkSession, root: str, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Hourly needs paired with every covering shift of the template."""
    t, shifts = _inputs(spark, root, template)
    return sh.shift_hour_membership(planning_demand(t.forecast(), t.productivity()), sh.shifts_frame(spark, shifts))


def shift_requirements(spark: SparkSession, root: str, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Rider-hours needed and peak need per store, day and shift."""
    t, shifts = _inputs(spark, root, template)
    needs = opt.day_needs(planning_demand(t.forecast(), t.productivity()))
    return requirements_rows(needs, shifts)


def capacity_plan_for(spark: SparkSession, root: str, template: str = DEFAULT_TEMPLATE, buffer: float = 1.0) -> DataFrame:
    """Riders per store, day and shift of ``template``."""
    t, shifts = _inputs(spark, root, template)
    return capacity_plan(t.forecast(), t.productivity(), shifts, buffer)


def capacity_plan_large_template(spark: SparkSession, root: str) -> DataFrame:
    """The plan for the four-shift chained template, solved exactly."""
    return capacity_plan_for(spark, root, LARGE_TEMPLATE)


def capacity_plan_summary_wide(spark: SparkSession, root: str, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """The published summary: one row per store-day, one column per shift."""
    t, shifts = _inputs(spark, root, template)
    return plan_summary(solve(t.forecast(), t.productivity(), shifts), shifts)


def capacity_plan_details(spark: SparkSession, root: str, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Hourly plan detail for every store, day and hour with demand."""
    t, shifts = _inputs(spark, root, template)
    demand = planning_demand(t.forecast(), t.productivity())
    return plan_details(opt.solve_shift_total(opt.day_needs(demand, with_orders=True), shifts), shifts)


def plan_shift_coverage(spark: SparkSession, root: str, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Needed against supplied rider-hours per shift of the plan."""
    t, shifts = _inputs(spark, root, template)
    return shift_coverage(solve(t.forecast(), t.productivity(), shifts), shifts)


def plan_tied_optima(spark: SparkSession, root: str, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Store-days whose shift-total model has more than one optimal plan."""
    t, shifts = _inputs(spark, root, template)
    needs = opt.day_needs(planning_demand(t.forecast(), t.productivity()))
    counted = opt.count_optima(needs, shifts)
    # A filter right on the count would be pushed below the search and run it a second time.
    return counted.select(F.inline(F.array(F.struct(*counted.columns)))).where(F.col("optimal_plans") >= 2)


def plan_hourly_shortfall(spark: SparkSession, root: str, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Hours where the plan leaves fewer riders than required."""
    t, shifts = _inputs(spark, root, template)
    hours = hourly_supply(solve(t.forecast(), t.productivity(), shifts), shifts)
    return hours.where(F.col("required") > F.col("supplied")).select(
        "warehouse", "date", "hour", "required", "supplied",
        (F.col("required") - F.col("supplied")).alias("shortfall"),
    )


def hourly_cover_plan(spark: SparkSession, root: str, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Fewest riders per store-day so that no hour inside a shift is short."""
    t, shifts = _inputs(spark, root, template)
    needs = opt.day_needs(planning_demand(t.forecast(), t.productivity()))
    cover = opt.solve_hourly_cover(needs, shifts)
    return cover.select(
        "warehouse", "date",
        F.inline(F.array(*[
            F.struct(F.lit(s.shift_no).alias("shift_no"), F.lit(s.label).alias("shift_label"),
                     F.col(f"y_{s.shift_no}").alias("riders"))
            for s in shifts
        ])),
        "total_riders",
    ).select("warehouse", "date", "shift_no", "shift_label", "riders", "total_riders")


def plan_model_comparison(spark: SparkSession, root: str, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Shift-total against hourly-cover riders per store-day, and hours the first leaves short."""
    t, shifts = _inputs(spark, root, template)
    solved = opt.solve_hourly_cover(solve(t.forecast(), t.productivity(), shifts), shifts)
    return solved.select(
        "warehouse", "date",
        sum((F.col(f"x_{s.shift_no}") for s in shifts), F.lit(0).cast("long")).alias("shift_total_riders"),
        F.col("total_riders").alias("hourly_cover_riders"),
        short_hours(shifts).cast("int").alias("short_hours"),
    )


def plan_buffer_sensitivity(
    spark: SparkSession, root: str, template: str = DISJOINT_TEMPLATE,
    buffers: tuple[float, ...] = SENSITIVITY_BUFFERS,
) -> DataFrame:
    """Total riders and paid rider-hours per store-day at several planning buffers.

    The zero-filled demand is built once and fanned out over the buffers, so
    all buffers share one shuffle.
    """
    t, shifts = _inputs(spark, root, template)
    dense = dm.attach_utilization(dm.zero_filled_forecast(t.forecast()), t.productivity())
    fanned = dense.withColumn("buffer", F.explode(F.array(*[F.lit(float(b)) for b in buffers])))
    needs = opt.day_needs(dm.riders_at_buffer(fanned), keys=("buffer", "warehouse", "date"))
    solved = opt.solve_shift_total(needs, shifts)
    return solved.select(
        "buffer", "warehouse", "date",
        sum((F.col(f"x_{s.shift_no}") for s in shifts), F.lit(0).cast("long")).alias("total_riders"),
        sum((F.lit(s.length) * F.col(f"x_{s.shift_no}") for s in shifts), F.lit(0).cast("long")).alias("rider_hours"),
    )


def shift_template_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Riders, paid rider-hours and short hours of every valid template per store-day.

    All templates are solved side by side on the same store-day rows, so the
    demand is built and shuffled once whatever the number of templates.
    """
    t = Tables(spark, root)
    templates = t.shift_templates()
    solved = opt.day_needs(planning_demand(t.forecast(), t.productivity()))
    rows = []
    for n, (template_id, shifts) in enumerate(sh.valid_templates(templates).items()):
        prefix = f"t{n}_"
        solved = opt.solve_shift_total(solved, shifts, prefix=prefix)
        x = f"{prefix}x_"
        covered = {h for s in shifts for h in s.hours()}
        riders = " + ".join(f"{x}{s.shift_no}" for s in shifts)
        paid = " + ".join(f"{s.length} * {x}{s.shift_no}" for s in shifts)
        short = " + ".join(f"greatest({opt.need_col(h)} - ({opt.supplied_sql(h, shifts, x)}), 0L)" for h in opt.HOURS)
        uncovered = " + ".join(["0", *[f"int({opt.need_col(h)} > 0)" for h in opt.HOURS if h not in covered]])
        rows.append(F.struct(F.lit(template_id).alias("template_id"), *map(F.expr, [
            f"{riders} AS total_riders", f"{paid} AS rider_hours", f"{short} AS short_rider_hours",
            f"{uncovered} AS uncovered_hours"])))
    return solved.select("warehouse", "date", F.inline(F.array(*rows))).select(
        "template_id", "warehouse", "date", "total_riders", "rider_hours", "short_rider_hours", "uncovered_hours"
    )


def city_rider_plan(spark: SparkSession, root: str, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Planned riders per city, day and shift across stores."""
    t, shifts = _inputs(spark, root, template)
    plan = capacity_plan(t.forecast(), t.productivity(), shifts)
    cities = t.productivity().select(
        "warehouse", F.lower(F.trim(F.col("city"))).alias("city")
    ).distinct()
    return (
        plan.join(cities, "warehouse", "inner")
        .groupBy("city", "date", "shift_no")
        .agg(
            F.first("shift_label").alias("shift_label"),
            F.count(F.lit(1)).alias("warehouses"),
            F.sum("riders").cast("long").alias("riders"),
        )
    )
