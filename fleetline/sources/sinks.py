"""Writers for published outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetline.sources.published import publish


def replace_table(spark: SparkSession, df: DataFrame, location: str) -> DataFrame:
    """Replace a table whole, in one step: a catalog name (``db.table``) or a Parquet folder.

    A folder is read through :func:`fleetline.sources.published.published`.  A catalog
    name is a view of the newest of its tables, which are called ``name_run_N``.  A run
    that stops midway leaves the old table.  Returns the table as written.
    """
    if "/" in location:
        return publish(df, location)
    n = 0
    while spark.catalog.tableExists(f"{location}_run_{n}"):
        n += 1
    df.write.saveAsTable(f"{location}_run_{n}")
    spark.sql(f"CREATE OR REPLACE VIEW {location} AS SELECT * FROM {location}_run_{n}")
    return spark.table(location)


def export_csv(df: DataFrame, path: str, order: list[str] | None = None) -> None:
    """CSV files with a header each; text written untrimmed and times as stored (no zone shift).

    With ``order``, rows are sorted by these columns across all files, whose names follow
    the order.  Many tasks write, so no task holds the whole export.
    """
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    (rows.write.mode("overwrite")
     .option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .csv(path))
