"""Prepare a corpus for training: filter, deduplicate, redact and pack its documents.

Each stage takes (spark, docs, tables folder) and works on all that the stage
before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm import line_dedup, near_dedup, packing, quality, secret_scan
from fleetline.llm.text import checkpointed, document_id, shared_folder, words_of

#: Words that a document needs, as in the quality rules.
LEAST_WORDS = 20


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that pass them."""
    return quality.good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; ``n_chars`` follows the text.

    A document that loses lines goes if fewer than ``LEAST_WORDS`` words are left of it:
    it was a copy, and what remains is no text to learn from.
    """
    # The other columns wait in one, so that none of them can be taken for the count of dropped lines.
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    cut = line_dedup.drop_shared_lines(docs.select(others, "doc_id", "text"))
    remnant = (F.col("line_dedup.dropped") > 0) & (F.size(words_of(F.col("text"))) < LEAST_WORDS)
    return _measured(cut.where(~remnant).select(*[F.col("text") if c == "text" else F.col(f"row.{c}") for c in docs.columns]))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near-duplicates; rows without a doc_id come last, and ids may repeat."""
    keyed = checkpointed(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_dedup.near_duplicates(keyed, id_column="_row").select(F.col("id").alias("_row"), "component")
    first = (keyed.select("_row", document_id("doc_id").alias("id")).join(groups, "_row")
             .groupBy("component").agg(F.min(F.struct("id", "_row")).alias("first")).select("first._row"))
    return keyed.join(first, "_row", "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their secrets masked."""
    return _measured(secret_scan.redact(docs, secret_scan.scan_new(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _measured(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality", keep_good_documents),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; what each returns is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for name, stage in STAGES:
        path = f"{out}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
