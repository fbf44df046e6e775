"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by k-means in exact integers.  The vectors lie in flat blocks,
sorted for each part along a Hilbert curve so that a block's points are close
together, with the box around them and their sum.  In every round the distances
from a codebook's entries to a block's box leave a short list of entries that can be
nearest to any of its points.  Mostly that is one, and the block's sum is all that the
round needs; else only the short list is compared with the points.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.llm.text import new_folder
from fleetline.llm.whitening import commonest_width, complete

#: Points to a block, and numbers to a chunk of vectors that are sorted together.
BLOCK = 32
CHUNK_NUMBERS = 1_000_000
#: Integers are kept below this, so that squared distances fit 64 bits for parts of up to 128 components.
LIMIT = 2**27


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point (a row of ``bits``-bit coordinates) along a Hilbert curve through the whole cube."""
    x = points.T.astype(np.uint64)
    turns = [np.uint64(1 << b) for b in range(bits - 1, 0, -1)]
    for bit in turns:
        low = bit - np.uint64(1)
        for axis in x:
            turned = (axis & bit) != 0
            swap = np.where(turned, np.uint64(0), (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], np.uint64)
    for bit in turns:
        flips ^= np.where((x[-1] & bit) != 0, bit - np.uint64(1), np.uint64(0))
    x ^= flips
    place = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << np.uint64(1) | axis >> np.uint64(bit) & np.uint64(1)
    return place


def _curve_order(points: np.ndarray) -> np.ndarray:
    points = points[:, :62].astype(np.int64)
    bits = min(8, 62 // points.shape[1])
    low, high = points.min(0), points.max()
    span = max(int(high - low.min()), 1)
    return np.argsort(hilbert_index((points - low) * (2**bits - 1) // span, bits), kind="stable")


def _chunk(x: np.ndarray, parts: int) -> list[bytes]:
    """For all parts in turn: order of the vectors, their points in that order, boxes and sums of the blocks."""
    orders, points, lows, highs, sums = [], [], [], [], []
    edges = np.arange(0, len(x), BLOCK)
    for part in np.split(x, parts, axis=1):
        order = _curve_order(part)
        own = part[order]
        orders.append(order.astype(np.int32))
        points.append(own.astype(np.int32))
        lows.append(np.minimum.reduceat(own, edges).astype(np.int32))
        highs.append(np.maximum.reduceat(own, edges).astype(np.int32))
        sums.append(np.add.reduceat(own, edges))
    return [np.stack(a).tobytes() for a in (orders, points, lows, highs, sums)]


_BLOCKS = "n int, orders binary, points binary, lows binary, highs binary, sums binary"


def _chunks(parts: int, scale: int, width: int):
    names = ["ids", "labels", *[c.split()[0] for c in _BLOCKS.split(", ")]]

    def chunk(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        n = table.num_rows
        flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        x = np.floor(flat.reshape(n, width) * scale)
        if np.abs(x).max() >= LIMIT:
            raise ValueError(f"vector components must stay below {LIMIT // scale} in size")
        lists = [pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), table.column(c).combine_chunks()) for c in ("id", "label")]
        return pa.RecordBatch.from_arrays(
            [*lists, pa.array([n], pa.int32()), *[pa.array([b], pa.binary()) for b in _chunk(x.astype(np.int64), parts)]], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, max(CHUNK_NUMBERS // width, 1) - rows)
                batch = batch.slice(part.num_rows)
                held.append(part)
                rows += part.num_rows
                if rows * width + width > CHUNK_NUMBERS:
                    yield chunk(held)
                    held, rows = [], 0
        if held:
            yield chunk(held)
    return run


class _Blocks:
    """The blocks of one chunk, for all parts."""

    def __init__(self, row: dict, parts: int, part_width: int):
        def array(name: str, kind: type, *shape: int) -> np.ndarray:
            return np.frombuffer(row[name], kind).reshape(parts, *shape)

        self.n = row["n"]
        self.orders = array("orders", np.int32, -1)
        self.points = array("points", np.int32, -1, part_width)
        self.lows, self.highs = (array(c, np.int32, -1, part_width).astype(np.int64) for c in ("lows", "highs"))
        self.sums = array("sums", np.int64, -1, part_width)
        self.sizes = np.minimum(BLOCK, self.n - np.arange(0, self.n, BLOCK))

    def nearest(self, part: int, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point in curve order, the first of equals, and which blocks have just one candidate."""
        low, high = self.lows[part][:, None], self.highs[part][:, None]
        least = (np.maximum(np.maximum(low - book, book - high), 0) ** 2).sum(-1)
        most = (np.maximum(np.abs(book - low), np.abs(book - high)) ** 2).sum(-1)
        candidates = least <= most.min(1, keepdims=True)
        single = candidates.sum(1) == 1
        found = np.repeat(candidates.argmax(1), self.sizes)
        open_points = np.flatnonzero(np.repeat(~single, self.sizes))
        if len(open_points):
            points = self.points[part][open_points].astype(np.int64)
            listed = np.repeat(candidates, self.sizes, axis=0)[open_points]
            best, entry = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
            for e in range(len(book)):
                at = np.flatnonzero(listed[:, e])
                distance = ((points[at] - book[e]) ** 2).sum(1)
                nearer = distance < best[at]
                best[at[nearer]], entry[at[nearer]] = distance[nearer], e
            found[open_points] = entry
        return found, single

    def totals(self, part: int, book: np.ndarray) -> np.ndarray:
        """Per entry, the sum of its points and, in a last column, their number."""
        found, single = self.nearest(part, book)
        out = np.zeros((len(book), book.shape[1] + 1), np.int64)
        first = found[::BLOCK]
        for e in range(len(book)):
            whole = single & (first == e)
            out[e, :-1] += self.sums[part][whole].sum(0)
            out[e, -1] += self.sizes[whole].sum()
        rest = np.flatnonzero(np.repeat(~single, self.sizes))
        for e in range(len(book)):
            own = rest[found[rest] == e]
            out[e, :-1] += self.points[part][own].sum(0, dtype=np.int64)
            out[e, -1] += len(own)
        return out


def _totals(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                blocks = _Blocks(row, parts, width)
                total += np.stack([blocks.totals(p, books[p]) for p in range(parts)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])
    return run


def fit_codebooks(chunks: DataFrame, books: np.ndarray, rounds: int) -> np.ndarray:
    """``books`` (part, entry, component) after ``rounds`` of k-means; entries without points stay as they are."""
    for _ in range(rounds):
        sums = chunks.select(*[c.split()[0] for c in _BLOCKS.split(", ")]).mapInArrow(_totals(books), "at long, total long")
        parts, entries, width = books.shape
        total = np.zeros(parts * entries * (width + 1), np.int64)
        for at, value in sums.groupBy("at").agg(F.sum("total")).collect():  # as many rows as the codebooks have numbers
            total[at] = value
        total = total.reshape(parts, entries, width + 1)
        count = total[:, :, -1:]
        books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)
    return books


def _coded(books: np.ndarray, id_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = books.shape
        for batch in batches:
            for i, row in enumerate(batch.select([c.split()[0] for c in _BLOCKS.split(", ")]).to_pylist()):
                blocks = _Blocks(row, parts, width)
                codes, error = np.zeros((blocks.n, parts), np.uint8), np.zeros(blocks.n, np.int64)
                for p in range(parts):
                    found, _ = blocks.nearest(p, books[p])
                    codes[blocks.orders[p], p] = found
                    error[blocks.orders[p]] += ((blocks.points[p] - books[p][found]) ** 2).sum(1)
                text = codes.tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i].values, batch.column("labels")[i].values,
                     pa.array([text[at : at + 2 * parts] for at in range(0, len(text), 2 * parts)]), pa.array(error)],
                    [id_column, "label", "code", "error"])
    return run


def code_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                 id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors (id, label, code, error), and the codebooks (part, entry, component).

    Components count as integers floor(scale * c).  Codebooks start from the vectors
    with the smallest ids, at most ``entries`` (up to 256) of them; ties go to the lower
    entry.  ``code`` has two hex digits for each part, ``error`` is the squared distance
    from the coded vector.  Vectors that are null, empty, or hold null or non-finite
    components are left out, as are those of another width than most have.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector")).where(complete(F.col("vector")))
    width = commonest_width(rows, "vector")
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == width)
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("id", "label")}
    folder = new_folder(spark, "vector-blocks")
    rows.mapInArrow(_chunks(parts, scale, width),
                    f"ids array<{kinds['id']}>, labels array<{kinds['label']}>, {_BLOCKS}").write.parquet(folder)
    chunks = spark.read.parquet(folder)
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()
    start = np.floor(np.array([r.vector for r in first]).reshape(len(first), width) * scale).astype(np.int64)
    books = fit_codebooks(chunks, start.reshape(len(first), parts, width // parts).swapaxes(0, 1), rounds if first else 0)
    coded = chunks.mapInArrow(_coded(books, id_column), f"{id_column} {kinds['id']}, label {kinds['label']}, code string, error long")
    return coded, books


def code_digest(vectors: DataFrame, id_column: str = "vec_id", **options) -> DataFrame:
    """Each vector's code and error, its label's whole error (nulls count as one label), and a hash of the codebooks."""
    coded, books = code_vectors(vectors, id_column=id_column, **options)
    folder = new_folder(vectors.sparkSession, "vector-codes")
    coded.write.parquet(folder)
    coded = vectors.sparkSession.read.parquet(folder)
    labels = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("own"))).select(
        id_column, "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
