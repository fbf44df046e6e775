"""The published plan summary, and replanning some of its stores and days.

The summary is stored by date.  A run that plans everything replaces all dates; a
replanning run writes only the dates it touches, each whole, and readers take every
date from its newest finished run.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.sources.published import folders, next_run

COLUMNS = ["warehouse", "date", "shift_no", "shift_label", "riders"]
_SCHEMA = "warehouse string, shift_no int, shift_label string, riders long, run int, scope string, date date"


def write_plan_summary(summary: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the long summary partitioned by date, replacing what the path held."""
    (summary.repartitionByRange("date", "warehouse").sortWithinPartitions("date", "warehouse", "shift_no")
     .write.mode("overwrite").partitionBy("date").format(fmt).save(path))


def store_plan(plan: DataFrame, location: str, fmt: str = "parquet") -> str:
    """Publish ``plan`` (a row per store, date and shift) as the whole summary; returns the run's folder."""
    run = f"{next_run(plan.sparkSession, location)}/scope=all"
    write_plan_summary(plan.select(*COLUMNS), run, fmt)
    return run


def replace_dates(rows: DataFrame, dates: DataFrame, location: str, fmt: str = "parquet") -> None:
    """Replace the summary's rows of all ``dates`` (a column ``date``) by ``rows``, in one step."""
    # A row without a store stands for every date, so that a date left without rows is replaced too.
    marks = dates.select("date").distinct().select(
        F.lit(None).cast("string").alias("warehouse"), "date", F.lit(None).cast("int").alias("shift_no"),
        F.lit(None).cast("string").alias("shift_label"), F.lit(None).cast("long").alias("riders"))
    write_plan_summary(rows.select(*COLUMNS).unionByName(marks), f"{next_run(rows.sparkSession, location)}/scope=dates", fmt)


def stored_plan(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """The summary as the newest finished run of each date left it."""
    root = location.rstrip("/")
    finished: dict[int, str] = {}
    for path in folders(spark, f"{root}/run=*/scope=*/_SUCCESS"):
        run, scope = re.search(r"/run=(\d+)/scope=(\w+)/", path).groups()
        finished[int(run)] = scope
    if not finished:
        raise FileNotFoundError(f"no plan has been stored at {location}")
    start = max((run for run, scope in finished.items() if scope == "all"), default=0)
    newest: dict[str, tuple[int, str]] = {}
    for path in folders(spark, f"{root}/run=*/scope=*/date=*"):
        run, date = re.search(r"/run=(\d+)/scope=\w+/date=([^/]+)$", path).groups()
        if int(run) in finished and int(run) >= start:
            newest[date] = max(newest.get(date, (-1, "")), (int(run), path))
    if not newest:
        return spark.createDataFrame([], _SCHEMA).select(*COLUMNS)
    rows = spark.read.schema(_SCHEMA).option("basePath", root).format(fmt).load(
        [path for _, path in newest.values()])
    return rows.where(F.col("warehouse").isNotNull()).select(*COLUMNS)
