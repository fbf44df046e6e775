"""Per-package building blocks of the weekly terminal report.

Everything here is keyed by package id.  Snapshots are reduced to one row per
package after hash-partitioning them by package id; the status logs are aggregated to one row per package before any
join, with partial aggregation on the map side, so a parcel with a huge
history (a scanner loop) never reaches a join or a single task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.functions import rules
from fleetline.functions.localtime import ntz_literal, to_local_time
from fleetline.functions.rules import IN_FORCE, ReportRules

# Local-time names of the snapshot's milestone columns.
MILESTONES = {
    "created_date": "order_creation_ts",
    "sort_date": "lvl2_in_success_in_sort_center_ts",
    "shipped_date": "lvl1_shipped_ts",
    "delivered_date": "lvl1_delivered_updated_ts",
    "delivery_failed_updated": "lvl1_delivery_failed_updated_ts",
    "returned_to_shipper": "lvl1_returned_to_shipper_updated_ts",
    "back_to_shipper": "lvl1_on_the_way_back_to_shipper_ts",
}


def distinct_packages(snapshot: DataFrame) -> DataFrame:
    """One row per package of a single snapshot day (its copies are identical).

    Partitioning by package id first lets this step and every later join on
    package id reuse one shuffle.  Copies are told by their id alone, so that
    columns nobody uses are neither read nor shuffled.
    """
    return snapshot.repartition("package_id").dropDuplicates(["package_id"])


def local_milestones(packages: DataFrame, rule_set: ReportRules = IN_FORCE) -> DataFrame:
    """Add every milestone in the package's local time."""
    return packages.withColumns(milestone_columns(rule_set))


def milestone_columns(rule_set: ReportRules = IN_FORCE) -> dict[str, F.Column]:
    """Every milestone in the package's local time, by name."""
    return {name: to_local_time(F.col(src), F.col("venture"), rule_set.offset_minutes) for name, src in MILESTONES.items()}


def package_local_milestones(packages: DataFrame) -> DataFrame:
    """package_id, venture and the seven local milestone times."""
    return local_milestones(packages).select("package_id", "venture", *MILESTONES)


def package_carrier_class(packages: DataFrame) -> DataFrame:
    """package_id with the carrier inputs and its class ``lmsp``."""
    return packages.select(
        "package_id", "venture", "lm_3pl_name", "lm_node_name",
        rules.carrier_class("venture", "lm_3pl_name", "lm_node_name").alias("lmsp"),
    )


def report_attributes(packages: DataFrame, rule_set: ReportRules = IN_FORCE) -> DataFrame:
    """Add payment class, destination city, seller type, shipping category, flag."""
    return packages.withColumns({
        "payment_class": rules.payment_class("payment_type"),
        "destination_city": rules.destination_city("lvl3_destination_address_name", rule_set),
        "seller_type": rules.seller_class("seller_name", rule_set),
        "shipping_category": rules.shipping_category("origin_type", "shipping_type"),
        "courier_name_clean": rules.clean_courier_name("courier_name"),
        "delivered_packages": rules.delivered_flag("lvl1_current_status"),
    })


def package_report_attributes(packages: DataFrame) -> DataFrame:
    return report_attributes(packages).select(
        "package_id", "payment_class", "destination_city", "seller_type", "shipping_category",
        F.col("courier_name_clean").alias("courier_name"), "delivered_packages",
    )


def package_item_rollup(items: DataFrame) -> DataFrame:
    """Per package_number: 1 if any item is cross-border, and the number of items.

    Identical repeated rows count once; all NULL package numbers form one group
    with 0 items.
    """
    unique = items.select("ds", "item_id", "package_number", "business_area").distinct()
    return unique.groupBy("package_number").agg(
        F.max(F.when(F.col("business_area") == F.lit("Crossborder"), F.lit(1)).otherwise(F.lit(0)))
        .alias("crossborder"),
        F.count("package_number").alias("items"),
    )


def closure_events(history: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Log rows whose action (or status) is one of the closing or cancelling values."""
    return history.where(F.col(column).isin(values))


def attach_item_rollup(packages: DataFrame, rollup: DataFrame) -> DataFrame:
    """Left join of the item rollup on package id: item_crossborder and item_count, NULL without items."""
    r = rollup.select(
        F.col("package_number").alias("package_id"),
        F.col("crossborder").alias("item_crossborder"),
        F.col("items").alias("item_count"),
    )
    return packages.join(r, "package_id", "left")


CLOSING_EVENTS = [rules.CLOSING_ACTION, rules.CANCELLING_ACTION, *rules.LATE_CLOSING_ACTIONS]
LEGACY_CLOSING_EVENTS = [rules.CLOSING_ACTION, rules.CANCELLING_ACTION]


def closure_columns(action: str, created: str, rule_set: ReportRules = IN_FORCE) -> tuple[F.Column, F.Column]:
    """Aggregates over log rows: the earliest local closing and the earliest local cancelling time.

    Scrapped, damaged and lost count as closing only from ``late_closing_from``.
    """
    what = F.col(action)
    local = to_local_time(created, "venture", rule_set.offset_minutes)
    closing = (what == F.lit(rules.CLOSING_ACTION)) | (
        what.isin(rules.LATE_CLOSING_ACTIONS) & (local >= ntz_literal(rule_set.late_closing_from)))
    return F.min(F.when(closing, local)), F.min(F.when(what == F.lit(rules.CANCELLING_ACTION), local))


def first_closure(history: DataFrame, rule_set: ReportRules = IN_FORCE) -> DataFrame:
    """Per unit_code: earliest local closing and cancelling time in the current log."""
    closed, cancelled = closure_columns("action", "create_at", rule_set)
    return closure_events(history, "action", CLOSING_EVENTS).groupBy("unit_code").agg(
        closed.alias("closed_updated"), cancelled.alias("cancelled_updated"))


def first_closure_legacy(history: DataFrame, rule_set: ReportRules = IN_FORCE) -> DataFrame:
    """Per package_id: earliest local closing and cancelling times in the legacy log."""
    closed, cancelled = closure_columns("status", "created_at", rule_set)
    return closure_events(history, "status", LEGACY_CLOSING_EVENTS).groupBy("package_id").agg(
        closed.alias("closed_updated"), cancelled.alias("cancelled_updated"))


def closure_times(packages: DataFrame, current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Attach both logs' closing and cancelling times; the current log wins."""
    cur = current.select(
        F.col("unit_code").alias("package_id"),
        F.col("closed_updated").alias("closed_current"),
        F.col("cancelled_updated").alias("cancelled_current"),
    )
    old = legacy.select(
        "package_id",
        F.col("closed_updated").alias("closed_legacy"),
        F.col("cancelled_updated").alias("cancelled_legacy"),
    )
    return (
        packages.join(cur, "package_id", "left")
        .join(old, "package_id", "left")
        .withColumns({
            "closing_time": rules.closure_time("closed_current", "closed_legacy"),
            "cancelling_time": rules.closure_time("cancelled_current", "cancelled_legacy"),
        })
    )


def terminal_time(packages: DataFrame, rule_set: ReportRules = IN_FORCE) -> DataFrame:
    """Add ``rule_no`` and ``terminal_status`` from local milestones and closure times."""
    rule, time = rules.terminal_rule(
        "lvl1_current_status", "delivered_date", "delivery_failed_updated", "back_to_shipper",
        "returned_to_shipper", "closing_time", "cancelling_time", rule_set.return_cutover,
    )
    return packages.withColumns({"rule_no": rule, "terminal_status": time})


def settled_packages(packages: DataFrame, current_log: DataFrame, legacy_log: DataFrame) -> DataFrame:
    """Distinct packages with local milestones, closure times and terminal time."""
    pk = local_milestones(distinct_packages(packages))
    return terminal_time(closure_times(pk, first_closure(current_log), first_closure_legacy(legacy_log)))
