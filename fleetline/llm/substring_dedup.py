"""Remove long byte strings that occur more than once in a collection of texts.

Texts are parsed without any fixed grid: a place becomes a *trigger* where the
rolling hash of the bytes there is the least of its neighbourhood.  Equal
strings hold the same triggers, so the text between triggers forms a dictionary
of phrases in which each copy of a passage is one entry.  Phrases that occur
once are dropped at once, phrases repeated with their whole surroundings are
marked at once, and only where copies begin or end are single places compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.llm import marks
from fleetline.llm.text import checkpointed

LENGTH = 400
GRAM = 16
#: A found range of places is stored as its number of places, plus this if its places are still to be compared.
OPEN = 1 << 32


def _span(length: int) -> int:
    """Neighbourhood of a trigger: every string of ``length`` holds one whose neighbourhood lies inside it."""
    return (length - GRAM + 3) // 3


def triggers(data: np.ndarray, starts: np.ndarray, rolling: marks.Rolling, span: int) -> np.ndarray:
    """Places whose hash is the least of some ``span`` neighbours in the same text; the first of equal ones."""
    n = len(data) - GRAM + 1
    if n < span:
        return np.zeros(0, np.int64)
    grams = (rolling.all(GRAM) >> np.uint64(31) << np.uint64(31)) | np.arange(n, dtype=np.uint64)
    blocks = np.full(-(-n // span) * span, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = grams
    blocks = blocks.reshape(-1, span)
    left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    right = np.minimum.accumulate(blocks, axis=1).ravel()
    least = np.minimum(left[: n - span + 1], right[span - 1 : n])
    inside = np.zeros(n + 1, np.int32)  # neighbourhoods that end before their text does
    last = starts[1:] - GRAM - span + 1
    whole = last >= starts[:-1]
    np.add.at(inside, starts[:-1][whole], 1)
    np.add.at(inside, last[whole] + 1, -1)
    found = np.zeros(n, bool)
    found[(least[np.cumsum(inside[: len(least)]) > 0] & np.uint64(OPEN // 2 - 1)).astype(np.int64)] = True
    return np.flatnonzero(found)


def _phrases(length: int, buckets: int):
    """Marks of phrases: the hash of what all places at the trigger share, and that of all they hold."""
    span = _span(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, starts in marks.pieces(batches):
            rolling = marks.Rolling(marks.letters(data))
            at = triggers(data, starts, rolling, span)
            doc = np.searchsorted(starts, at, "right") - 1
            before = np.concatenate([[-1], at[:-1]])
            before[np.concatenate([[True], doc[1:] != doc[:-1]])[: len(at)]] = -1
            first = np.where(before < 0, starts[doc], np.maximum(before - span + 2, starts[doc]))
            last = np.minimum(at - span + 1, starts[doc + 1] - length)
            some = last >= first
            at, doc, first, last = at[some], doc[some], first[some], last[some]
            if not len(at):
                continue
            core = rolling.of(at - span + 1, at - 2 * span + 2 + length)
            whole = rolling.of(first, last + length)
            whole = marks.mix(whole ^ (at - first).astype(np.uint64)) & ~np.uint64(1023)
            hashes = np.stack([core, whole | (last - first + 1).astype(np.uint64)], 1)
            yield marks.pack((core % np.uint64(buckets)).astype(np.int64), doc, first - starts[doc], hashes, ids)
    return run


def _dictionary(table: pa.Table) -> pa.Table:
    """Ranges of places that repeat as a whole, and ranges to compare place by place."""
    doc, start, hashes, ids = marks.unpack(table, 2)
    order = np.lexsort((hashes[:, 1], hashes[:, 0]))
    core, whole = hashes[order, 0], hashes[order, 1]
    new_core = np.concatenate([[True], core[1:] != core[:-1]])[: len(core)]
    new_whole = new_core | np.concatenate([[True], whole[1:] != whole[:-1]])[: len(core)]
    in_core, in_whole = np.cumsum(new_core) - 1, np.cumsum(new_whole) - 1
    copies = np.bincount(in_whole)[in_whole] if len(core) else in_whole
    variants = np.bincount(in_core, new_whole)[in_core] if len(core) else in_core
    n = (whole & np.uint64(1023))
    marked = np.flatnonzero(copies > 1)
    # One copy of each variant stands for all of them where variants meet.
    compared = np.flatnonzero(new_whole & (variants > 1))
    take = np.concatenate([marked, compared])
    kind = np.concatenate([n[marked], n[compared] | np.uint64(OPEN)])
    take = order[take]
    return pa.Table.from_batches([marks.by_document(doc[take], start[take], kind[:, None], ids)])


def _places(length: int, buckets: int):
    """Marks of single places in the ranges to compare."""
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        ranges = marks.per_document(found, 1)
        out = []
        for batch in docs.to_batches():
            for ids, data, starts in marks.pieces(iter([batch])):
                doc, place = [], []
                for i, key in enumerate(map(tuple, ids[:, :2].tolist())):
                    if key in ranges:
                        begin, kind = ranges[key]
                        opened = kind[:, 0] >= OPEN
                        n = (kind[opened, 0] & np.uint64(1023)).astype(np.int64)
                        if len(n):
                            begin = np.repeat(begin[opened] - np.cumsum(n) + n, n) + np.arange(n.sum())
                            doc.append(np.full(len(begin), i))
                            place.append(begin)
                if doc:
                    doc, place = np.concatenate(doc), np.concatenate(place)
                    at = place + starts[doc]
                    hashes = marks.Rolling(marks.letters(data)).of(at, at + length)
                    out.append(marks.pack((hashes % np.uint64(buckets)).astype(np.int64), doc, place, hashes[:, None], ids))
        return pa.Table.from_batches(out or [marks.pack(*[np.zeros(0, np.int64)] * 5)])
    return run


def _equal_places(table: pa.Table) -> pa.Table:
    doc, start, hashes, ids = marks.unpack(table)
    order = np.argsort(hashes[:, 0])
    same = np.diff(hashes[order, 0]) == 0
    take = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(order) else order
    take = take[np.lexsort((start[take], doc[take]))]
    return pa.Table.from_batches([marks.by_document(doc[take], start[take], np.ones((len(take), 1), np.uint64), ids)])


def _cut(length: int):
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        ranges = marks.per_document(found, 1)
        out: dict[str, list] = {"id": [], "version": [], "n_bytes": [], "removed": [], "text": []}
        for row in range(docs.num_rows):
            key = (docs.column("id")[row].as_py(), docs.column("version")[row].as_py())
            text = docs.column("text")[row].as_py().encode()
            spans = []
            if key in ranges:
                begin, kind = ranges[key]
                closed = kind[:, 0] < OPEN
                begin = begin[closed]
                begin, end = marks.merged(begin, begin + kind[closed, 0].astype(np.int64) - 1 + length)
                spans = [{"start": a, "end": b} for a, b in zip(begin.tolist(), end.tolist())]
            kept, at = [], 0
            for span in spans:
                kept.append(text[at : span["start"]])
                at = span["end"]
            for name, value in zip(out, (*key, len(text), spans, b"".join([*kept, text[at:]]))):
                out[name].append(value)
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table([pa.array(v, t) for v, t in zip(
            out.values(), (pa.int64(), pa.int64(), pa.int64(), spans_type, pa.binary()))], names=list(out))
    return run


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id",
                            text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: id, version, n_bytes, ``removed`` (intervals of bytes) and the bytes that are left.

    A byte goes if it lies in a string of ``length`` bytes that starts anywhere
    else too, in the same text or another; no occurrence stays.  Strings do not
    cross texts.  A null text is empty.  A repeated row counts as another text.
    """
    buckets = marks.bucket_count(docs, text_column)
    keyed = marks.keyed_documents(docs, buckets, id_column, text_column)
    ranges = checkpointed(
        keyed.mapInArrow(_phrases(length, buckets), marks.MARKS)
        .groupBy("bucket").applyInArrow(_dictionary, marks.MARKS))
    places = (
        keyed.groupBy("home").cogroup(ranges.groupBy("bucket")).applyInArrow(_places(length, buckets), marks.MARKS)
        .groupBy("bucket").applyInArrow(_equal_places, marks.MARKS))
    return keyed.groupBy("home").cogroup(ranges.union(places).groupBy("bucket")).applyInArrow(
        _cut(length), "id long, version long, n_bytes long, removed array<struct<start: long, end: long>>, text binary")


def substring_digest(docs: DataFrame) -> DataFrame:
    """Per document: bytes, bytes removed, removed runs, hash of the bytes that are left."""
    return remove_repeated_strings(docs).select(
        F.col("id").alias("doc_id"), "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))
