"""Shift templates: parsing, validation, hour membership and overlaps.

A template is an ordered list of shifts typed as ``"start,end"``, both hours
inclusive.  The template table is small and fixed, so its windows run in a
single partition; the planning jobs collect only the one template they plan
with, because its shifts name the output columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetline.functions.labels import shift_label


@dataclass(frozen=True)
class Shift:
    """One shift of a template: position, first and last hour (inclusive)."""

    shift_no: int
    start: int
    end: int

    @property
    def length(self) -> int:
        return self.end - self.start + 1

    @property
    def label(self) -> str:
        return f"capacity_shift_{self.start}_{self.end}"

    def hours(self) -> range:
        return range(self.start, self.end + 1)


def overlap_hours(a: Shift, b: Shift) -> int:
    """Hours two shifts share, both ends inclusive; 0 when disjoint."""
    return max(0, min(a.end, b.end) - max(a.start, b.start) + 1)


def shift_table(templates: DataFrame) -> DataFrame:
    """Parse and validate every template row.

    ``problem`` is the first of unparsable, out_of_range, overnight, repeated;
    ``template_ok`` is true when no row of the template has a problem.
    """
    parts = F.split(F.col("hours"), ",")
    first = F.trim(F.get(parts, 0))
    second = F.trim(F.get(parts, 1))
    digits = "^[0-9]+$"
    parsed = (F.size(parts) == 2) & first.rlike(digits) & second.rlike(digits)
    start_big = F.when(parsed, first.try_cast("long"))
    end_big = F.when(parsed, second.try_cast("long"))
    in_range = start_big.between(0, 23) & end_big.between(0, 23)
    rows = templates.select(
        "template_id",
        "shift_no",
        parsed.alias("parsed"),
        start_big.alias("start_big"),
        end_big.alias("end_big"),
        F.coalesce(in_range, F.lit(False)).alias("in_range"),
    )
    same_hours = Window.partitionBy("template_id", "start_big", "end_big")
    earlier = F.min("shift_no").over(same_hours) < F.col("shift_no")
    problem = (
        F.when(~F.col("parsed"), F.lit("unparsable"))
        .when(~F.col("in_range"), F.lit("out_of_range"))
        .when(F.col("start_big") > F.col("end_big"), F.lit("overnight"))
        .when(earlier, F.lit("repeated"))
    )
    checked = rows.withColumn("problem", problem)
    template_ok = F.max(F.col("problem").isNotNull().cast("int")).over(Window.partitionBy("template_id")) == 0
    return checked.select(
        "template_id",
        "shift_no",
        F.col("start_big").try_cast("int").alias("start_hour"),
        F.col("end_big").try_cast("int").alias("end_hour"),
        F.when(F.col("parsed"), shift_label(F.col("start_big"), F.col("end_big"))).alias("shift_label"),
        "problem",
        template_ok.alias("template_ok"),
    )


def valid_shifts(templates: DataFrame) -> DataFrame:
    """Shifts of templates that ``shift_table`` marks valid."""
    return shift_table(templates).where(F.col("template_ok")).select(
        "template_id", "shift_no", "start_hour", "end_hour", "shift_label"
    )


def template_shifts(templates: DataFrame, template_id: str) -> list[Shift]:
    """The validated shifts of one template, in shift order; fails on an invalid template."""
    rows = (
        shift_table(templates.where(F.col("template_id") == F.lit(template_id)))
        .orderBy("shift_no")
        .collect()
    )
    if not rows:
        raise ValueError(f"shift template {template_id!r} not found")
    bad = [(r.shift_no, r.problem) for r in rows if r.problem is not None]
    if bad:
        raise ValueError(f"shift template {template_id!r} is invalid: {bad}")
    return [Shift(r.shift_no, r.start_hour, r.end_hour) for r in rows]


def valid_templates(templates: DataFrame) -> dict[str, list[Shift]]:
    """The shifts of every template without a problem, in shift order, by template id."""
    found: dict[str, list[Shift]] = {}
    for r in valid_shifts(templates).orderBy("template_id", "shift_no").collect():
        found.setdefault(r.template_id, []).append(Shift(r.shift_no, r.start_hour, r.end_hour))
    return found


def shifts_frame(spark, shifts: list[Shift]) -> DataFrame:
    """A template's shifts as a small DataFrame (shift_no, start_hour, end_hour, shift_label)."""
    return spark.createDataFrame(
        [(s.shift_no, s.start, s.end, s.label) for s in shifts],
        "shift_no int, start_hour int, end_hour int, shift_label string",
    )


def expand_shift_hours(shifts: DataFrame) -> DataFrame:
    """One row per hour of each shift, end hour included."""
    return shifts.select(
        *[c for c in shifts.columns if c not in ("start_hour", "end_hour")],
        F.explode(F.sequence("start_hour", "end_hour")).alias("hour"),
    )


def shift_hour_membership(demand: DataFrame, shifts: DataFrame) -> DataFrame:
    """Each hourly need paired with every shift covering its hour (range join on hour).

    The template's hours form a fixed, small table, broadcast to the demand.
    """
    hours = F.broadcast(expand_shift_hours(shifts.select("shift_no", "start_hour", "end_hour")))
    return demand.join(hours, "hour", "inner").select("warehouse", "date", "hour", "shift_no", "riders")


def shift_overlap_matrix(templates: DataFrame) -> DataFrame:
    """Hours shared by each ordered pair of shifts of every valid template, diagonal included."""
    shifts = valid_shifts(templates)
    a = shifts.select("template_id", F.col("shift_no").alias("shift_i"),
                      F.col("start_hour").alias("si"), F.col("end_hour").alias("ei"))
    b = shifts.select("template_id", F.col("shift_no").alias("shift_j"),
                      F.col("start_hour").alias("sj"), F.col("end_hour").alias("ej"))
    overlap = F.least("ei", "ej") - F.greatest("si", "sj") + F.lit(1)
    return (
        a.join(b, "template_id")
        .where(overlap > 0)
        .select("template_id", "shift_i", "shift_j", overlap.cast("int").alias("overlap_hours"))
    )


def shift_overlap_components(templates: DataFrame) -> DataFrame:
    """Groups of shifts linked by shared hours, directly or through others.

    Shifts are intervals, so a sweep in start order finds the groups: a shift
    opens a new group when it starts after every earlier shift has ended.
    """
    shifts = valid_shifts(templates)
    order = Window.partitionBy("template_id").orderBy("start_hour", "end_hour", "shift_no")
    reach = F.max("end_hour").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("start_hour") > reach), F.lit(1)).otherwise(F.lit(0))
    swept = shifts.withColumn("opens", opens).withColumn(
        "group_seq", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    group = Window.partitionBy("template_id", "group_seq")
    return swept.select(
        "template_id",
        "shift_no",
        F.min("shift_no").over(group).alias("component"),
        F.count(F.lit(1)).over(group).cast("int").alias("component_size"),
    )


def components(shifts: list[Shift]) -> list[list[Shift]]:
    """The same sweep for one collected template: its groups, each in shift order."""
    ordered = sorted(shifts, key=lambda s: (s.start, s.end, s.shift_no))
    groups: list[list[Shift]] = []
    reach = None
    for s in ordered:
        if reach is None or s.start > reach:
            groups.append([s])
            reach = s.end
        else:
            groups[-1].append(s)
            reach = max(reach, s.end)
    return [sorted(g, key=lambda s: s.shift_no) for g in groups]
