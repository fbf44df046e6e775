"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the histogram of lengths matters for the packing, and it has no more
entries than a sequence has tokens.  A linear program over configurations (sets
of lengths that fit one sequence) is solved by multiplicative weights: lengths
not yet covered gain weight, and a knapsack dynamic program finds the next
configuration.  The solution is rounded down, and what is left is packed best
fit first.  Spark tokenises, ranks the pieces of each length and places them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetline.llm import token_ids
from fleetline.llm.text import checkpointed, document_id

CAPACITY = 2048


def _pieces(path: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.uint32(end_id).tobytes()
        for keys, ids, at in token_ids.encoded_texts(batches, path):
            rows, at = [], at.tolist()
            for own, lo, hi in zip(keys[:, 0].tolist(), at, at[1:]):
                raw, n = ids[lo:hi].astype("<u4").tobytes() + end, hi - lo + 1
                rows += [(own, i, i * capacity, min(capacity, n - i * capacity),
                          zlib.crc32(raw[4 * i * capacity : 4 * (i + 1) * capacity])) for i in range(-(-n // capacity))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             ["id", "piece", "start", "length", "ids_crc32"])
    return run


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text's tokens and ``end_id``, cut where they exceed ``capacity``: id, piece, start, length, ids_crc32."""
    none = F.lit(0).cast("long")
    return docs.select(document_id(id_column).alias("id"), none.alias("version"), none.alias("home"),
                       F.coalesce(text_column, F.lit("")).alias("text")).mapInArrow(
        _pieces(tokenizer, capacity, end_id), "id long, piece long, start long, length long, ids_crc32 long")


def knapsack(values: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each length 1..capacity so that the values are greatest and the lengths fit."""
    lengths = np.flatnonzero(values > 0)
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    worth = values[lengths]
    for room in range(1, capacity + 1):
        n = np.searchsorted(lengths, room, "right")
        best[room] = best[room - 1]
        if n:
            total = best[room - lengths[:n]] + worth[:n]
            i = int(total.argmax())
            if total[i] > best[room]:
                best[room], choice[room] = total[i], lengths[i]
    taken, room = np.zeros(capacity + 1, np.int64), capacity
    while room > 0:
        if choice[room]:
            taken[choice[room]] += 1
            room -= choice[room]
        else:
            room -= 1
    return taken


@dataclass(frozen=True)
class Configuration:
    """Lengths, how often each is taken, and the number of sequences filled like this."""

    lengths: np.ndarray
    takes: np.ndarray
    sequences: int


def solve(counts: np.ndarray, rounds: int = 250, rate: float = 0.15) -> list[Configuration]:
    """Configurations that hold every piece; ``counts[n]`` pieces have length n."""
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    plan: list[Configuration] = []

    def use(taken: np.ndarray, times: int) -> None:
        lengths = np.flatnonzero(taken)
        left[lengths] -= taken[lengths] * times
        plan.append(Configuration(lengths, taken[lengths], times))

    present = np.flatnonzero(left)
    if len(present) > 1:
        columns: dict[bytes, list] = {}
        covered = np.zeros(capacity + 1)
        for _ in range(rounds):
            weights = np.zeros(capacity + 1)
            # Prices stay near each length's share of a sequence; uncovered lengths are dearer.
            weights[present] = present / capacity * np.exp(-rate * (covered[present] - covered[present].mean()))
            taken = knapsack(weights, capacity)
            lengths = np.flatnonzero(taken)
            step = (left[lengths] / taken[lengths]).min()
            covered[lengths] += taken[lengths] * step / left[lengths]
            columns.setdefault(taken.tobytes(), [taken, 0.0])[1] += step
        scale = 1 / max(covered[present].max(), 1e-9)
        for taken, amount in sorted(columns.values(), key=lambda c: -c[1]):
            lengths = np.flatnonzero(taken)
            times = min(int(amount * scale), int((left[lengths] // taken[lengths]).min()))
            if times:
                use(taken, times)
    while left.any():
        taken, room = np.zeros(capacity + 1, np.int64), capacity
        while room and (fits := np.flatnonzero((left - taken)[: room + 1])).size:
            length = int(fits[-1])
            n = min(room // length, int(left[length] - taken[length]))
            taken[length] += n
            room -= n * length
        lengths = np.flatnonzero(taken)
        use(taken, int((left[lengths] // taken[lengths]).min()))
    return plan


def _place(plan: list[Configuration]):
    """Turn a piece's length and rank among its equals into a sequence and an offset."""
    capacity = max((int(c.lengths[-1]) for c in plan), default=0)
    used, base, rows = np.zeros(capacity + 1, np.int64), 0, []
    for c in plan:
        offset = 0
        for length, n in zip(c.lengths.tolist(), c.takes.tolist()):
            rows.append((length << 44 | int(used[length]), base, n, offset))
            used[length] += n * c.sequences
            offset += n * length
        base += c.sequences
    slots = np.array(sorted(rows), np.int64).reshape(-1, 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            key = length << 44 | rank
            slot = slots[np.searchsorted(slots[:, 0], key, "right") - 1] if len(key) else slots[:0]
            nth = key - slot[:, 0]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")],
                 pa.array(slot[:, 1] + nth // slot[:, 2]), pa.array(slot[:, 3] + nth % slot[:, 2] * length)],
                ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (id, piece, start, length, ids_crc32) with ``sequence_id`` and ``offset``, without gaps from 0.

    Repeated rows are packed as often as they occur.
    """
    pieces = checkpointed(pieces)
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    # Pieces of one length are ranked in about as many parts as a part has rows.
    parts = int(counts.sum() ** 0.5) + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = checkpointed(dealt.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece")) - 1
    ranked = dealt.withColumn("own", own).join(sizes, ["length", "part"]).withColumn("rank", F.col("own") + F.col("before"))
    return ranked.select("id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        _place(solve(counts)), "id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents with their places in sequences."""
    return pack(tokenised_pieces(docs, tokenizer, capacity), capacity).select(
        F.col("id").alias("doc_id"), F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
        "sequence_id", "offset")
