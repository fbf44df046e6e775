"""Hashes of positions in many texts, packed for the shuffle.

A *mark* is a place in a document with one or more 64-bit hashes.  Texts have
about as many places as words or bytes, so marks travel as packed arrays, one
row per bucket and piece of input, and not as a row each.  Every bucket of
hashes, and every bucket of documents, is small enough for one task because
the number of buckets follows the size of the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.llm.text import document_id

BASE = 0xD6E8FEB86659FD93
#: Text handled at a time in a task, and text per bucket.
PIECE_BYTES = 3_000_000
BUCKET_BYTES = 16_000_000
MARKS = "bucket long, ids binary, counts binary, starts binary, hashes binary"
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
_LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def bucket_count(docs: DataFrame, text_column: str = "text") -> int:
    """Buckets for the texts of ``docs``: by their size, and a few for every shuffle partition."""
    size = docs.select(F.sum(F.octet_length(text_column))).first()[0] or 0
    return max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES, 1)


def keyed_documents(docs: DataFrame, buckets: int, id_column: str, text_column: str) -> DataFrame:
    """id, version (hash of the text), home (bucket of the document) and text."""
    return docs.select(
        document_id(id_column).alias("id"), F.xxhash64(text_column).alias("version"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    ).withColumn("home", F.pmod(F.xxhash64("id", "version"), F.lit(buckets))).select("id", "version", "home", "text")


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Rolling:
    """Rabin-Karp hashes of any ranges of a sequence, from one running sum."""

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        n = len(values)
        if len(Rolling._powers) <= n:
            size = max(2 * n, 1 << 20)
            for name, base in (("_powers", BASE), ("_inverse", pow(BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(Rolling, name, np.cumprod(steps))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * Rolling._powers[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * Rolling._inverse[start])

    def all(self, length: int) -> np.ndarray:
        """Of every range of ``length``, by start."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * Rolling._inverse[:n]) if n > 0 else np.zeros(0, np.uint64)


def pieces(batches: Iterator[pa.RecordBatch], size: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents of about ``size`` bytes: ids (id, version, home), all bytes, where each text starts."""
    for batch in batches:
        text = batch.column("text").cast(pa.large_binary())
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "version", "home")], 1)
        starts = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(text):
            to = max(at + 1, int(np.searchsorted(starts, starts[at] + size, "right")) - 1)
            yield keys[at:to], data[starts[at] : starts[to]], starts[at : to + 1] - starts[at]
            at = to


def letters(data: np.ndarray) -> np.ndarray:
    return _LETTERS[data]


def word_places(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin and end, and where each text's words start among them."""
    space = SPACES[data]
    first = ~space
    first[1:] &= space[:-1]
    opening = starts[:-1][starts[:-1] < starts[1:]]
    first[opening] = ~space[opening]
    last = ~space
    last[:-1] &= space[1:]
    closing = starts[1:][starts[:-1] < starts[1:]] - 1
    last[closing] = ~space[closing]
    begin = np.flatnonzero(first)
    return begin, np.flatnonzero(last) + 1, np.searchsorted(begin, starts)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words start among them."""
    begin, end, first = word_places(data, starts)
    return Rolling(letters(data)).of(begin, end), first


def _planes(numbers: np.ndarray, kind: str = "<u4") -> bytes:
    """Numbers with equal-rank bytes side by side, which compress well."""
    numbers = np.ascontiguousarray(numbers, kind)
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _numbers(planes: bytes, kind: str = "<u4") -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _packed_ids(ids: np.ndarray) -> bytes:
    """Documents (id, version, home).  Neighbours in a table mostly have ids close to each other, so steps are sent."""
    steps = np.diff(ids[:, 0], prepend=0)
    signs_last = (steps << 1) ^ (steps >> 63)
    return _planes(signs_last, "<i8") + _planes(ids[:, 2], "<i8") + ids[:, 1].tobytes()


def _unpacked_ids(packed: bytes) -> np.ndarray:
    third = len(packed) // 3
    steps, home = _numbers(packed[:third], "<i8"), _numbers(packed[third : 2 * third], "<i8")
    steps = ((steps >> 1) & (2**63 - 1)) ^ -(steps & 1)
    return np.stack([np.cumsum(steps), np.frombuffer(packed[2 * third :], np.int64), home], 1)


def _steps(starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each start as the step from the one before it in the same document; ``first`` are the documents' first marks."""
    steps = np.diff(starts, prepend=np.uint32(0))
    steps[first] = starts[first]
    return steps


def _places(steps: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.cumsum(steps, dtype=np.uint32)
    first = np.cumsum(counts, dtype=np.int64) - counts
    return total - np.repeat(total[first] - steps[first], counts)


def _cut_hashes(hashes: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each hash."""
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, :width].tobytes() if width < 8 else hashes.tobytes()


def _whole_hashes(cut: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(cut) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(cut, np.uint8).reshape(-1, width)
    return out.view(np.uint64).ravel()


def pack(bucket: np.ndarray, doc: np.ndarray, start: np.ndarray, hashes: np.ndarray, ids: np.ndarray,
         width: int = 8) -> pa.RecordBatch:
    """Marks as one row per bucket.  ``doc`` indexes ``ids`` and ascends; ``hashes`` has a row per mark.

    Starts travel as steps within their document, which are small, and ``width`` bytes of each hash.
    """
    narrow = bucket.astype(np.uint16) if len(bucket) and bucket.max() < 65536 else bucket
    order = np.argsort(narrow, kind="stable")
    sorted_buckets = bucket[order]
    cuts = np.flatnonzero(np.diff(sorted_buckets)) + 1
    rows = []
    for take in np.split(order, cuts) if len(order) else []:
        docs = doc[take]
        first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
        rows.append((int(bucket[take[0]]), _packed_ids(ids[docs[first]]), _planes(np.diff(np.append(first, len(docs)))),
                     _planes(_steps(start[take].astype(np.uint32), first)),
                     _cut_hashes(hashes[take], width)))
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
        ["bucket", "ids", "counts", "starts", "hashes"])


def unpack(table: pa.Table, n_hashes: int = 1, width: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """doc, start, hashes and ids of packed marks; ``doc`` indexes ``ids``."""
    docs, starts, hashes, ids, n = [], [], [], [], 0
    rows = zip(*[table.column(c).to_pylist() for c in ("ids", "counts", "starts", "hashes")])
    for key, count, start, value in rows:
        own = _unpacked_ids(key)
        docs.append(np.repeat(np.arange(n, n + len(own)), _numbers(count)))
        starts.append(_places(_numbers(start), _numbers(count)))
        hashes.append(_whole_hashes(value, width).reshape(-1, n_hashes) if n_hashes else np.zeros((0, 0)))
        ids.append(own)
        n += len(own)
    if not ids:
        return np.zeros(0, int), np.zeros(0, np.uint32), np.zeros((0, n_hashes), np.uint64), np.zeros((0, 3), np.int64)
    return np.concatenate(docs), np.concatenate(starts), np.concatenate(hashes), np.concatenate(ids)


def by_document(doc: np.ndarray, start: np.ndarray, hashes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """The given marks, packed by the home bucket of their documents."""
    order = np.argsort(doc, kind="stable")
    doc = doc[order]
    return pack(ids[doc, 2], doc, start[order], hashes[order], ids)


def per_document(table: pa.Table, n_hashes: int = 0) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """Marks of each document (id, version): starts in order, with their hashes."""
    doc, start, hashes, ids = unpack(table, n_hashes)
    _, keys = np.unique(ids[:, :2], axis=0, return_inverse=True) if len(ids) else (None, np.zeros(0, int))
    keys = keys.ravel()
    order = np.lexsort((start, keys[doc])) if len(doc) else np.zeros(0, int)
    doc, start, hashes = doc[order], start[order], hashes[order] if n_hashes else hashes
    cuts = np.flatnonzero(np.diff(keys[doc])) + 1 if len(doc) else np.zeros(0, int)
    found = {}
    for lo, hi in zip([0, *cuts], [*cuts, len(doc)]) if len(doc) else []:
        found[tuple(ids[doc[lo], :2].tolist())] = (start[lo:hi].astype(np.int64), hashes[lo:hi] if n_hashes else None)
    return found


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal intervals covered by the given ones, which come in order of start."""
    if not len(starts):
        return starts, ends
    reach = np.maximum.accumulate(ends)
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]
