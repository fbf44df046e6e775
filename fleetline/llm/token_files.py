"""Files of token ids in document order, packed by Simple-8b, and their readers.

A token file is a Parquet folder, so it can lie in any store that Spark writes to
and appears whole or not at all.  Each row is a chunk: the ids of some whole
documents, one after another, as packed 64-bit words, with the place where each
block of ids begins and the id count of each document.  ``shard`` and ``chunk``
give the order of the rows, which is the ascending order of document ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetline.llm import marks, packed_words, token_ids
from fleetline.llm.text import NO_ID, document_id

#: Text to a shard, and ids to a chunk unless one document has more.
SHARD_BYTES = 64_000_000
CHUNK_IDS = 1_000_000
CHUNK = ("shard long, chunk int, before long, n long, docs binary, lengths binary, words binary, blocks binary, "
         "escaped binary")


def _chunk(chunk: int, before: int, docs: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    packed = packed_words.encode(ids)
    parts = docs, lengths, packed.words, packed.blocks, packed.escaped
    numbers = [TaskContext.get().partitionId(), chunk, before, len(ids)]
    return pa.RecordBatch.from_arrays(
        [pa.array([v], t) for v, t in zip(numbers, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
        + [pa.array([p.tobytes()], pa.binary()) for p in parts],
        [c.split()[0] for c in CHUNK.split(", ")])


def _packed_texts(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = before = held = 0
        docs, lengths, parts = [], [], []
        for keys, ids, at in token_ids.encoded_texts(batches, tokenizer):
            # Every document gets its end id: its place moves on by the documents before it.
            docs.append(keys[:, 0])
            lengths.append(np.diff(at) + 1)
            parts.append(np.insert(ids, at[1:], end_id))
            held += len(parts[-1])
            if held >= CHUNK_IDS:
                yield _chunk(chunk, before, np.concatenate(docs), np.concatenate(lengths), np.concatenate(parts))
                chunk, before, held, docs, lengths, parts = chunk + 1, before + held, 0, [], [], []
        if docs:
            yield _chunk(chunk, before, np.concatenate(docs), np.concatenate(lengths), np.concatenate(parts))
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Write the ids of every text, each followed by ``end_id``, to ``folder`` in ascending document order.

    A null text has only its end id.  Documents without an id come last, and those
    with equal ids stand next to each other.  Fails if ``folder`` exists.
    """
    rows = docs.select(document_id(id_column).alias("id"), F.xxhash64(text_column).alias("version"),
                       F.lit(0).cast("long").alias("home"), F.coalesce(text_column, F.lit("")).alias("text"))
    size = docs.select(F.sum(F.octet_length(text_column))).first()[0] or 0
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))
    ordered = rows.repartitionByRange(shards, "id", "version").sortWithinPartitions("id", "version")
    ordered.mapInArrow(_packed_texts(tokenizer, end_id), CHUNK).write.option("compression", "zstd").parquet(folder)


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Each chunk as its columns, document ids, where each document's ids start, and all ids."""
    for batch in batches:
        for row in batch.to_pylist():
            docs, lengths = (np.frombuffer(row[c], np.int64) for c in ("docs", "lengths"))
            packed = packed_words.Packed(
                row["n"], np.frombuffer(row["words"], np.uint64), np.frombuffer(row["blocks"], np.uint32),
                np.frombuffer(row["escaped"], np.uint64))
            yield row, docs, np.concatenate([[0], np.cumsum(lengths)]), packed_words.decode(packed)


def _read(spark: SparkSession, folder: str, column: str, value: Callable[[np.ndarray], pa.Array], kind: str) -> DataFrame:
    """doc_id, start, n_tokens and ``value`` of every document in a token file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, docs, at, ids in unpacked(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, mask=docs == NO_ID), pa.array(at[:-1] + row["start"]), pa.array(np.diff(at)), value(ids, at)],
                ["doc_id", "start", "n_tokens", column])

    chunks = spark.read.parquet(folder)
    # Where each shard's first id stands among all ids: 16 bytes for every 64 MB of text, or for every
    # shuffle partition of a small table, and so always small enough to broadcast.
    sizes = chunks.groupBy("shard").agg(F.sum("n").alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    placed = chunks.join(F.broadcast(shards), "shard").withColumn("start", F.col("first") + F.col("before"))
    return placed.select("start", "n", "docs", "lengths", "words", "blocks", "escaped").mapInArrow(
        run, f"doc_id long, start long, n_tokens long, {column} {kind}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token file: doc_id, start (ids of all documents before it), n_tokens and ids."""
    return _read(spark, folder, "ids", lambda ids, at: pa.ListArray.from_arrays(
        pa.array(at, pa.int32()), pa.array(ids.astype(np.int64))), "array<long>")


def token_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_token_files`, with the crc32 of the ids as 32-bit numbers instead of the ids."""
    def crc(ids: np.ndarray, at: np.ndarray) -> pa.Array:
        raw = memoryview(ids.astype("<u4")).cast("B")
        return pa.array([zlib.crc32(raw[4 * lo : 4 * hi]) for lo, hi in zip(at[:-1].tolist(), at[1:].tolist())], pa.int64())
    return _read(spark, folder, "ids_crc32", crc, "long")
