"""The text operators over whole tables, each a function of (spark, tables folder).

Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm import (
    line_dedup, main_text, near_dedup, neighbours, packing, passage_dedup, quality, secret_scan, sentence_pieces,
    substring_dedup, token_files, vector_codes, whitening,
)
from fleetline.llm.text import new_folder


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids with merge-dropout, and the text they decode to."""
    model = _vocabulary("piece_bpe_32k.model")
    encoded = sentence_pieces.encode_documents(_read(spark, folder, "documents"), model, rate=0.1, seed=1)
    return sentence_pieces.decode_documents(encoded, model).select(F.col("id").alias("doc_id"), "ids", "text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without runs of 20 words that an earlier place holds."""
    return passage_dedup.passage_digest(_read(spark, folder, "documents"))


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it and its host pass the quality rules."""
    return quality.quality_digest(_read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in as few sequences of 2,048 as possible."""
    return packing.packed_documents(_read(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates and whether it is the one that stays."""
    return near_dedup.near_digest(_read(spark, folder, "documents"))


def secret_places(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in every document, each distinct text scanned once."""
    return secret_scan.secrets_digest(_read(spark, folder, "documents"))


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without strings of 400 bytes that occur more than once."""
    return substring_dedup.substring_digest(_read(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_pages(_read(spark, folder, "pages"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document holds."""
    return line_dedup.line_dedup_digest(_read(spark, folder, "documents"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in token files that hold all documents in order."""
    files = new_folder(spark, "token-files")
    token_files.write_token_files(_read(spark, folder, "documents"), files, _vocabulary("word_bpe_49k.json"), end_id=1)
    return token_files.token_digest(spark, files)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every vector."""
    return whitening.whiten(_read(spark, folder, "embeddings"))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as eight codebook entries, with its error and its label's."""
    return vector_codes.code_digest(_read(spark, folder, "embeddings"))
