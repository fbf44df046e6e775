"""Outputs that readers see change in one step.

Every write goes to a folder of its own, ``run=N`` under the output's location, and
counts once its job has committed.  Readers take the newest finished run, so a run
that stops midway leaves the old output in place.  Old runs stay until the store's own
retention removes them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in whichever store they lie."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def numbered(paths: list[str], name: str) -> dict[int, str]:
    """Paths by the number in their ``name=N`` folder."""
    return {int(m.group(1)): p for p in paths for m in [re.search(rf"/{name}=(\d+)(/|$)", p)] if m}


def next_run(spark: SparkSession, location: str) -> str:
    """The folder for the next write; numbers of unfinished runs aren't used again."""
    root = location.rstrip("/")
    return f"{root}/run={max(numbered(folders(spark, f'{root}/run=*'), 'run'), default=-1) + 1}"


def newest_run(spark: SparkSession, location: str) -> str | None:
    """The folder of the newest finished run, or None before the first."""
    finished = numbered(folders(spark, f"{location.rstrip('/')}/run=*/_SUCCESS"), "run")
    return finished[max(finished)].rsplit("/", 1)[0] if finished else None


def publish(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as the new Parquet output at ``location`` and return it as written."""
    spark = df.sparkSession
    run = next_run(spark, location)
    df.write.parquet(run)
    return spark.read.parquet(run)


def published(spark: SparkSession, location: str) -> DataFrame:
    """The output at ``location`` as its newest finished run left it."""
    run = newest_run(spark, location)
    if run is None:
        raise FileNotFoundError(f"nothing has been published at {location}")
    return spark.read.parquet(run)
