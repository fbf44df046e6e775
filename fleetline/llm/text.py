"""Column expressions and small helpers that the text operators share."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACE = " \t\n\x0b\x0c\r"
SPACE_RUN = "[ \\t-\\r]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Rows without an id count as one document that comes after all others.
NO_ID = 2**63 - 1


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; on a single machine without one, a folder of its own."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master.split("[")[0] != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; a cluster needs a folder that all machines share")
        path = tempfile.mkdtemp(prefix="checkpoints-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor costs no earlier work."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that doesn't exist yet, inside the shared folder."""
    return os.path.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex}")


def document_id(name: str) -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID))


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for a null or blank text."""
    bare = F.btrim(text, F.lit(SPACE))
    return F.when(F.coalesce(F.length(bare), F.lit(0)) == 0, F.array().cast("array<string>")).otherwise(
        F.split(bare, SPACE_RUN))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and no other letter, in lower case."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
