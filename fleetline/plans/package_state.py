"""Persistent package tables: current state from snapshots, and the report history.

The current-state table is keyed by package id and kept as numbered versions
(``version=N`` folders).  Applying snapshot rows writes the next version from
the latest one, so a reader never sees a half-merged table and a failed apply
leaves the previous version current.  Merging keeps, per package, the row of
the latest ``ds``; rows of an equal or earlier ``ds`` never replace it, which
makes re-applying a partition change nothing.

The report history is partitioned by ``week_start``; each run of a week has a
folder of its own, and readers take the newest finished one.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.functions.localtime import week_anchors
from fleetline.sources.published import folders, numbered
from fleetline.sources.tables import PACKAGE_SCHEMA

STATE_COLUMNS = [f.name for f in PACKAGE_SCHEMA.fields]


def latest_per_package(rows: DataFrame, key: str = "package_id", order: str = "ds") -> DataFrame:
    """Per key, the row with the greatest ``order`` value (identical copies count once)."""
    others = [c for c in rows.columns if c not in (key,)]
    best = rows.repartition(key).groupBy(key).agg(F.max(F.struct(order, *[c for c in others if c != order])).alias("_row"))
    return best.select(key, *[F.col("_row")[c].alias(c) for c in others]).select(*rows.columns)


def current_state(spark: SparkSession, target: str) -> DataFrame | None:
    """The latest finished version of the current-state table, or None before the first apply.

    A version counts once its job has committed; what a stopped job left behind does not.
    """
    finished = numbered(folders(spark, f"{target.rstrip('/')}/version=*/_SUCCESS"), "version")
    return spark.read.parquet(finished[max(finished)].rsplit("/", 1)[0]) if finished else None


def apply_snapshot_rows(spark: SparkSession, target: str, rows: DataFrame) -> DataFrame:
    """Merge snapshot rows into the current-state table; a later ds wins per package."""
    incoming = rows.select(*STATE_COLUMNS)
    current = current_state(spark, target)
    merged = latest_per_package(incoming if current is None else current.select(*STATE_COLUMNS).unionByName(incoming))
    begun = numbered(folders(spark, f"{target.rstrip('/')}/version=*"), "version")
    merged.write.parquet(f"{target.rstrip('/')}/version={max(begun, default=-1) + 1}")
    return current_state(spark, target)


def snapshot_days(packages: DataFrame) -> list[str]:
    """The ds partitions present in a snapshot table, in yyyyMMdd order (few: one per day)."""
    return sorted(r.ds for r in packages.select("ds").distinct().collect())


def apply_snapshot_partition(spark: SparkSession, target: str, packages: DataFrame, ds: str) -> DataFrame:
    """Apply one ds partition of the snapshot table to the current-state table."""
    return apply_snapshot_rows(spark, target, packages.where(F.col("ds") == F.lit(ds)))


def report_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Every week's rows as its newest finished run left them."""
    newest: dict[str, tuple[int, str]] = {}
    for path in folders(spark, f"{history_path.rstrip('/')}/week_start=*/run=*/_SUCCESS"):
        week, run = re.search(r"/week_start=([^/]+)/run=(\d+)/", path).groups()
        newest[week] = max(newest.get(week, (-1, "")), (int(run), path.rsplit("/", 1)[0]))
    # Weeks written before each run had a folder of its own hold their files directly.
    plain = [path for path in folders(spark, f"{history_path.rstrip('/')}/week_start=*/*.parquet")
             if re.search(r"/week_start=([^/]+)/", path).group(1) not in newest]
    weeks = [
        spark.read.option("basePath", history_path).parquet(*paths).select(
            F.col("week_start").cast("date").alias("week_start"), "package_id", "lmsp", "terminal_status",
            "delivered_packages", "venture")
        for paths in ([path for _, path in newest.values()], plain) if paths
    ]
    return reduce(DataFrame.unionByName, weeks)


def replace_report_week(spark: SparkSession, history_path: str, report: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Replace the history rows of ``as_of``'s week with ``report``; other weeks stay.

    Each run writes a folder of its own, and readers take a week's newest
    finished run.  A run that stops midway changes nothing, and an empty report
    leaves the week empty.
    """
    week = f"{history_path.rstrip('/')}/week_start={week_anchors(as_of).last_monday}"
    begun = numbered(folders(spark, f"{week}/run=*"), "run")
    report.select("package_id", "lmsp", "terminal_status", "delivered_packages", "venture").write.parquet(
        f"{week}/run={max(begun, default=-1) + 1}")
    return report_history(spark, history_path)
