"""Structured Streaming versions of the planning and package jobs.

Each job reads a folder of Parquet files as a stream, keeps its running state
in Spark's state store (restored from the checkpoint after a stop) and writes
its output so that a replayed micro-batch changes nothing:

* riders per store-hour go to a file sink, which commits each batch exactly
  once through its metadata log;
* keyed results (first closure, hourly counts, package state) go through
  ``foreachBatch`` into a *change log* partitioned by batch id.  A batch
  overwrites only its own partition, so a replay after a crash rewrites the
  same rows.  Reading the table folds the change log per key: earliest time,
  latest count, newest snapshot.  After every ``FOLD_AFTER`` batches the folded
  rows are written beside the log, and later reads start from them.

No watermark drops late rows: these outputs count rows however late, so the
state keeps every key (use the RocksDB state store provider on a cluster).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.functions import rules
from fleetline.functions.localtime import ntz_literal, to_local_time
from fleetline.operators import demand as dm
from fleetline.sources.published import folders, numbered, publish
from fleetline.sources.tables import FORECAST_SCHEMA, PACKAGE_SCHEMA, STATUS_LOG_SCHEMA, nan_to_null

#: Batches that a change log gathers before their folded rows are written.
FOLD_AFTER = 20

def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _run(query_writer, timeout_s: int | None) -> None:
    """Run until all available input is processed; without a time limit, however long that takes."""
    query = query_writer.trigger(availableNow=True).start()
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()


def _change_log_writer(path: str):
    """foreachBatch function appending a batch's rows to ``path`` under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

    return write


def read_change_log(spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table that a change log stands for: its newest folded rows and all later batches, folded.

    ``fold`` takes and returns rows with the log's columns, ``batch_id`` included.
    """
    upto, rows = _folded(spark, path)
    later = [p for n, p in numbered(folders(spark, f"{path.rstrip('/')}/batch_id=*"), "batch_id").items() if n > upto]
    if later or rows is None:
        log = spark.read.option("basePath", path).parquet(*(later or [path])).withColumn(
            "batch_id", F.col("batch_id").cast("long"))
        rows = log if rows is None else rows.unionByName(log)
    return fold(rows)


def _folded(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """The last batch in the newest folded rows, and these rows."""
    finished = numbered(folders(spark, f"{path.rstrip('/')}/_folded/upto=*/run=*/_SUCCESS"), "upto")
    if not finished:
        return -1, None
    return max(finished), spark.read.parquet(finished[max(finished)].rsplit("/", 1)[0])


def fold_change_log(spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame],
                    after: int = FOLD_AFTER) -> None:
    """Write the folded rows of a change log once ``after`` batches have come since the last time.

    For use between runs of the stream, when no batch can be replayed.  Batches stay
    where they are; readers no longer open those that are folded.
    """
    batches = numbered(folders(spark, f"{path.rstrip('/')}/batch_id=*"), "batch_id")
    upto = _folded(spark, path)[0]
    if sum(n > upto for n in batches) >= after:
        publish(read_change_log(spark, path, fold), f"{path.rstrip('/')}/_folded/upto={max(batches)}")


# ---------------------------------------------------------------- riders


def streaming_required_riders(
    spark: SparkSession, source: str, productivity: DataFrame, sink: str, checkpoint: str,
    max_files: int | None = None, timeout_s: int | None = None,
) -> DataFrame:
    """Riders per forecast row as rows arrive, joined to static productivity.

    Identical repeated forecast rows are dropped by the stream's state, so each
    appears once in the sink whichever batch it arrives in.  Missing hours are
    not filled in.  Returns the sink as read back.
    """
    forecast = _source(spark, source, FORECAST_SCHEMA, max_files).select(
        "warehouse", "date", "hour", nan_to_null("forecasted_orders").alias("forecasted_orders")
    )
    targets = dm.productivity_targets(productivity).where(F.col("potential_utilization").isNotNull())
    rows = dm.riders_at_buffer(forecast.dropDuplicates().join(targets, "warehouse", "inner"), 1.0)
    out = rows.select("warehouse", "date", "hour", "forecasted_orders", "riders")
    _run(out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", sink).outputMode("append"), timeout_s)
    return spark.read.parquet(sink)


# ---------------------------------------------------------------- status log


def streaming_first_closure(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    max_files: int | None = None, timeout_s: int | None = None,
) -> DataFrame:
    """Earliest local closing and cancelling time per package as status events stream in."""
    log = _source(spark, source, STATUS_LOG_SCHEMA, max_files)
    action = F.col("action")
    events = log.where(
        action.isin([rules.CLOSING_ACTION, rules.CANCELLING_ACTION, *rules.LATE_CLOSING_ACTIONS])
    ).select("unit_code", "action", to_local_time("create_at", "venture").alias("local"))
    local = F.col("local")
    closing = (action == F.lit(rules.CLOSING_ACTION)) | (
        action.isin(rules.LATE_CLOSING_ACTIONS) & (local >= ntz_literal(rules.LATE_CLOSING_FROM))
    )
    state = events.groupBy("unit_code").agg(
        F.min(F.when(closing, local)).alias("closed_updated"),
        F.min(F.when(action == F.lit(rules.CANCELLING_ACTION), local)).alias("cancelled_updated"),
    )
    _run(state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_change_log_writer(table)), timeout_s)
    fold_change_log(spark, table, _earliest_closure)
    return first_closure_table(spark, table)


def _earliest_closure(log: DataFrame) -> DataFrame:
    """A later row can only make a time earlier."""
    return log.groupBy("unit_code").agg(
        *[F.min(c).alias(c) for c in ("closed_updated", "cancelled_updated")], F.max("batch_id").alias("batch_id"))


def first_closure_table(spark: SparkSession, table: str) -> DataFrame:
    """Per package the earliest closing and cancelling time."""
    return read_change_log(spark, table, _earliest_closure).drop("batch_id")


def streaming_hourly_action_counts(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    max_files: int | None = None, timeout_s: int | None = None,
) -> DataFrame:
    """Distinct events per stored hour and action as the log streams in, late rows included."""
    log = _source(spark, source, STATUS_LOG_SCHEMA, max_files)
    counts = (
        log.select("event_id", "action", "create_at")
        .dropDuplicates(["event_id"])
        .groupBy(F.window("create_at", "1 hour").alias("w"), "action")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), "action", "events")
    )
    _run(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_change_log_writer(table)), timeout_s)
    fold_change_log(spark, table, _latest_count)
    return hourly_action_counts_table(spark, table)


def _latest_count(log: DataFrame) -> DataFrame:
    """Each key's count from its latest batch."""
    return log.groupBy("window_start", "action").agg(
        F.max_by("events", "batch_id").alias("events"), F.max("batch_id").alias("batch_id"))


def hourly_action_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """Distinct events per stored hour and action."""
    return read_change_log(spark, table, _latest_count).drop("batch_id")


# ---------------------------------------------------------------- package state


def streaming_package_upsert(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    max_files: int | None = None, timeout_s: int | None = None,
) -> DataFrame:
    """Current package state from snapshot rows streaming in; a later ds wins.

    The stream keeps, per package, the row of the latest ds seen so far; a late
    row of an older ds never replaces it.
    """
    rows = _source(spark, source, PACKAGE_SCHEMA, max_files).select(
        "package_id", "ds", "venture", "lvl1_current_status", "lvl1_delivered_updated_ts"
    )
    state = rows.groupBy("package_id").agg(
        F.max(F.struct("ds", "venture", "lvl1_current_status", "lvl1_delivered_updated_ts")).alias("row")
    ).select("package_id", "row.*")
    _run(state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_change_log_writer(table)), timeout_s)
    fold_change_log(spark, table, _latest_snapshot)
    return package_state_table(spark, table)


def _latest_snapshot(log: DataFrame) -> DataFrame:
    """Per package the row of the latest ds."""
    row = F.struct("ds", "venture", "lvl1_current_status", "lvl1_delivered_updated_ts")
    return log.groupBy("package_id").agg(F.max(row).alias("row"), F.max("batch_id").alias("batch_id")).select(
        "package_id", "row.*", "batch_id")


def package_state_table(spark: SparkSession, table: str) -> DataFrame:
    """The current state of every package."""
    return read_change_log(spark, table, _latest_snapshot).select(
        "package_id", "venture", "lvl1_current_status", "lvl1_delivered_updated_ts", "ds")
