"""Remove passages that an earlier document, or an earlier place, already holds.

Every run of a fixed number of words gets a Rabin-Karp hash.  The hashes are
brought together in buckets, and every run but the first of its kind is marked.
Marked runs of one document merge into the longest intervals to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.llm import marks

WORDS = 20
#: Bytes sent of each hash.
HASH_BYTES = 7


def _window_marks(words: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, starts in marks.pieces(batches):
            hashes, first = marks.word_hashes(data, starts)
            windows = marks.Rolling(hashes).all(words)
            doc = np.repeat(np.arange(len(ids)), np.diff(first))[: len(windows)]
            whole = np.flatnonzero(np.arange(len(windows)) + words <= first[doc + 1])
            if len(whole):
                doc, windows = doc[whole], windows[whole]
                # The bucket tells the remainder of the hash, so only the quotient is sent.  Seven bytes hold
                # all of it from 256 buckets on; smaller tables make do with 56 bits and the bucket.
                quotient, bucket = np.divmod(windows, np.uint64(buckets))
                yield marks.pack(bucket.astype(np.int64), doc, whole - first[doc], quotient[:, None], ids, HASH_BYTES)
    return run


def _later_marks(table: pa.Table) -> pa.Table:
    """Of the marks in one bucket, those whose hash an earlier place holds."""
    doc, start, hashes, ids = marks.unpack(table, width=HASH_BYTES)
    order = np.argsort(hashes[:, 0])
    same = np.diff(hashes[order, 0]) == 0
    shared = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(order) else order
    place = ids[doc[shared]]
    order = shared[np.lexsort((start[shared], place[:, 1], place[:, 0], hashes[shared, 0]))]
    later = order[1:][np.diff(hashes[order, 0]) == 0]
    # Copies of a row hold the same places; none of them is later than another.
    first = np.concatenate([[True], np.diff(hashes[order, 0]) != 0]) if len(order) else np.zeros(0, bool)
    lead = order[np.flatnonzero(first)][np.cumsum(first)[1:] - 1] if len(order) else order
    lead = lead[np.diff(hashes[order, 0]) == 0] if len(order) else lead
    other = (ids[doc[later]] != ids[doc[lead]]).any(1) | (start[later] != start[lead])
    later = later[other]
    return pa.Table.from_batches([marks.by_document(doc[later], start[later], np.zeros((len(later), 0)), ids)])


def _cut(words: int):
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        removed = marks.per_document(found)
        out: dict[str, list] = {"id": [], "version": [], "n_words": [], "removed": [], "text": []}
        for row in range(docs.num_rows):
            key = (docs.column("id")[row].as_py(), docs.column("version")[row].as_py())
            text = docs.column("text")[row].as_py().encode().split()
            spans = []
            if key in removed:
                begin, end = marks.merged(removed[key][0], removed[key][0] + words)
                spans = [{"start": a, "end": b} for a, b in zip(begin.tolist(), end.tolist())]
            kept, at = [], 0
            for span in spans:
                kept += text[at : span["start"]]
                at = span["end"]
            for name, value in zip(out, (*key, len(text), spans, b" ".join(kept + text[at:]).decode())):
                out[name].append(value)
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table([pa.array(v, t) for v, t in zip(
            out.values(), (pa.int64(), pa.int64(), pa.int64(), spans_type, pa.string()))], names=list(out))
    return run


def remove_repeated_passages(docs: DataFrame, words: int = WORDS, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: id, version, n_words, ``removed`` (intervals of words) and the text that is left.

    A word goes if it lies in a run of ``words`` words that also starts earlier:
    in a smaller id, or earlier in the same document.  What is left is joined by
    single blanks.  A null text has no words.  Rows without an id come last.
    Repeated rows are one document and take nothing from each other.
    """
    buckets = marks.bucket_count(docs, text_column)
    keyed = marks.keyed_documents(docs, buckets, id_column, text_column)
    later = (
        keyed.mapInArrow(_window_marks(words, buckets), marks.MARKS)
        .groupBy("bucket").applyInArrow(_later_marks, marks.MARKS)
    )
    return keyed.groupBy("home").cogroup(later.groupBy("bucket")).applyInArrow(
        _cut(words), "id long, version long, n_words long, removed array<struct<start: long, end: long>>, text string")


def passage_digest(docs: DataFrame) -> DataFrame:
    """Per document: words, words removed, hash of the words that are left."""
    return remove_repeated_passages(docs).select(
        F.col("id").alias("doc_id"), "n_words",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]).alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"))
