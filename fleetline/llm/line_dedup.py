"""Drop lines that several documents share.

Every line is normalised and hashed, the distinct documents of each hash are
counted, and lines whose count reaches the threshold go from all documents but
the first.  The remaining lines are put together again by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.llm.text import SPACE, ascii_lower, checkpointed, document_id


def line_key(line: Column) -> Column:
    """The form in which lines are compared: bare of outer white space, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(SPACE)))


def _fingerprint(text: Column) -> Column:
    """96 bits in two plain columns' worth of hash."""
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))


def shared_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per line that is to go: id, version (hash of the whole text), position.

    A line counts if its key has ``min_chars`` code points.  It goes from each
    document but the smallest id holding it once ``min_documents`` documents hold it.
    """
    lines = (
        docs.select(document_id(id_column).alias("id"), F.xxhash64(text_column).alias("version"),
                    F.posexplode(F.split(text_column, "\n", -1)).alias("position", "line"))
        .select("id", "version", "position", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("id", "version", "position", _fingerprint(F.col("key")).alias("key"))
    )
    # First the documents of each line are told apart, then counted, so that a
    # line found in a third of all documents never meets in one task.
    shared = (
        lines.select("key", "id").distinct()
        .groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.min("id").alias("first_id"))
        .where(F.col("documents") >= min_documents)
        .select("key", "first_id")
    )
    # Written first, so that the join reads both sides fresh and can split a busy line.
    return (lines.join(checkpointed(shared), "key").where(F.col("id") != F.col("first_id"))
            .select("id", "version", "position"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, the text without shared lines.

    Adds ``line_dedup`` (struct of ``lines``, counted before, and ``dropped``).
    A null or empty text is one empty line and stays as it is.  Rows without an
    id count as one document that comes last.  Repeated rows of one id are one
    document: none takes a line from the other.
    """
    drops = (
        shared_lines(docs, min_chars, min_documents, id_column, text_column)
        .groupBy(F.col("id").alias("_drop_id"), F.col("version").alias("_drop_version"))
        .agg(F.collect_set("position").alias("_drop_positions"))
    )
    text = F.col(text_column)
    joined = docs.join(
        drops, (document_id(id_column) == F.col("_drop_id")) & (F.xxhash64(text) == F.col("_drop_version")), "left")
    lines = F.split(text, "\n", -1)
    with_lines = joined.withColumn("_lines", F.when(F.col("_drop_positions").isNotNull(), lines))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_drop_positions"))
    with_kept = with_lines.withColumn(
        "_kept", F.transform(kept, lambda i: F.get(F.col("_lines"), i)))
    n_lines = F.coalesce(F.length(text) - F.length(F.translate(text, "\n", "")), F.lit(0)) + 1
    return with_kept.select(
        *[F.when(F.col("_kept").isNull(), text).otherwise(F.array_join("_kept", "\n")).alias(c)
          if c == text_column else F.col(f"`{c}`") for c in docs.columns],
        F.struct(n_lines.cast("long").alias("lines"),
                 F.coalesce(F.size("_drop_positions"), F.lit(0)).cast("long").alias("dropped")).alias("line_dedup"),
    )


def line_dedup_digest(docs: DataFrame) -> DataFrame:
    """Per document: lines before dropping, lines dropped, hash of the text that is left."""
    narrow = docs.select("doc_id", "text")
    return drop_shared_lines(narrow).select(
        "doc_id", F.col("line_dedup.lines").alias("n_lines"), F.col("line_dedup.dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
