"""Group near-duplicate documents by the words they share.

Each document is the set of its word shingles.  One hash per shingle fills the
bins of a signature (one-permutation hashing); bins left empty copy a bin drawn
for them at random (optimal densification).  Bands of the signature name
buckets.  In a bucket every document is first compared with two centres: the
smallest id, and the document that shares the largest buckets, which is the
original if the others are its edits.  Then those that are still in different
groups are compared with each other, so that no pair of a bucket is missed and
yet a large group costs few comparisons.  Similarity is computed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.llm import marks
from fleetline.llm.text import checkpointed, document_id

BINS, ROWS = 256, 8
#: Documents compared with one centre in one task at a time.
STAR = 512
#: For each bin, all bins in a random order: an empty one takes the first that is filled.
_DRAWS = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1)


def shingle_sets(data: np.ndarray, starts: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted.  Fewer words than a shingle make one; no words make none."""
    capital = (data >= 65) & (data <= 90)
    hashes, first = marks.word_hashes(data + capital * np.uint8(32), starts)
    rolling = marks.Rolling(hashes)
    runs = rolling.all(words)
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= words:
            yield np.unique(runs[lo : hi - words + 1])
        else:
            yield rolling.of(np.array([lo]), np.array([hi])) if hi > lo else np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash in each bin of a sorted, non-empty set."""
    bins = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
    filled = np.zeros(BINS, bool)
    filled[bins[first]] = True
    out = np.zeros(BINS, np.uint64)
    out[bins[first]] = shingles[first]
    empty = np.flatnonzero(~filled)
    draws = _DRAWS[empty]
    out[empty] = out[draws[np.arange(len(empty)), filled[draws].argmax(1)]]
    return out


def _signatures(words: int):
    weights = np.cumprod(np.full(ROWS, marks.BASE, np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, starts in marks.pieces(batches):
            sizes, names, bands = [], [], []
            for shingles in shingle_sets(data, starts, words):
                sizes.append(len(shingles))
                if not len(shingles):
                    names.append(None)
                    bands.append(None)
                    continue
                names.append(shingles.sum().tobytes() + marks.mix(shingles).sum().tobytes())
                band = (signature(shingles).reshape(-1, ROWS) * weights).sum(1) + np.arange(BINS // ROWS, dtype=np.uint64)
                bands.append(marks.mix(band).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[:, 0]), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "content", "bands"])
    return run


def _compare(words: int, percent: int):
    """In a star of documents, those similar enough to its centre."""
    def run(table: pa.Table) -> pa.Table:
        centre, links = None, []
        table = table.sort_by([("is_centre", "descending")])
        for batch in table.to_batches():
            ones = pa.array(np.zeros(batch.num_rows, np.int64))
            keyed = pa.RecordBatch.from_arrays([batch.column("id"), ones, ones, batch.column("text")],
                                               ["id", "version", "home", "text"])
            for ids, data, starts in marks.pieces(iter([keyed])):
                for own, shingles in zip(ids[:, 0].tolist(), shingle_sets(data, starts, words)):
                    if centre is None:
                        centre, name = shingles, own
                        continue
                    both = len(np.intersect1d(centre, shingles, assume_unique=True))
                    if 100 * both >= percent * (len(centre) + len(shingles) - both):
                        links.append((name, own))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _meet(words: int, percent: int):
    """Compare the outsiders of a bucket with its members, but for those already in one group (``version``)."""
    def run(table: pa.Table) -> pa.Table:
        keys, sets = [], []
        for ids, data, starts in marks.pieces(iter(table.select(["id", "version", "home", "text"]).to_batches())):
            for key, shingles in zip(ids, shingle_sets(data, starts, words)):
                if len(shingles):
                    keys.append(key)
                    sets.append(shingles)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if sets:
            names, group, outside = np.array(keys).T
            sizes = np.array([len(x) for x in sets])
            first = np.cumsum(sizes) - sizes
            codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
            held = np.zeros(codes.max() + 1, np.int32)
            for i in np.flatnonzero(outside):
                own = codes[first[i] : first[i] + sizes[i]]
                apart = group != group[i]
                if not apart.any():
                    break
                held[own] = 1
                both = np.add.reduceat(held[codes], first)
                held[own] = 0
                near = apart & (100 * both >= percent * (sizes + sizes[i] - both))
                a.append(np.full(near.sum(), names[i]))
                b.append(names[near])
                group[np.isin(group, group[near])] = group[i]
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})
    return run


def _remaining(shared: DataFrame, groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between documents that share a bucket but no group yet.

    Of two such documents at least one is outside the bucket's most frequent
    group.  These outsiders meet all members, part by part.
    """
    grouped = checkpointed(
        shared.join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("bucket", "id", F.coalesce("component", "id").alias("version")))
    # Buckets with the same members count once.
    open_ = checkpointed(
        grouped.groupBy("bucket").agg(
            F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("id")).alias("x"),
            F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"), F.mode("version").alias("most"),
            F.min("version").alias("low"), F.max("version").alias("high"))
        .where(F.col("low") < F.col("high")).groupBy("members", "x", "y")
        .agg(F.min(F.struct("bucket", "most")).alias("one")).select("members", "one.*"))
    inside = checkpointed(grouped.join(open_, "bucket").withColumn("outside", F.col("version") != F.col("most")))
    counts = checkpointed(inside.groupBy("bucket").agg(F.count_if("outside").alias("outsiders")))

    def parts(count: str) -> Column:
        return F.ceil(F.col(count) * 2 / STAR)

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), parts(count) - 1))

    dealt = inside.join(counts, "bucket")
    members = dealt.select("bucket", every("outsiders").alias("row"), F.pmod(F.xxhash64("id"), parts("members")).alias("column"),
                           "id", "version", F.lit(0).cast("long").alias("home"))
    outsiders = dealt.where("outside").select(
        "bucket", F.pmod(F.xxhash64("id"), parts("outsiders")).alias("row"), every("members").alias("column"),
        "id", "version", F.lit(1).cast("long").alias("home"))
    return checkpointed(members.union(outsiders).join(texts, "id").groupBy("bucket", "row", "column").applyInArrow(
        _meet(words, percent), "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node that ``links`` (a, b) reach from each node.

    Every round all nodes of one label take the least label around any of them,
    and then the label of that label, so that long chains need few rounds.
    """
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        around = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("label").alias("near"))
        closer = labels.join(around, "node").groupBy("label").agg(F.min(F.least("label", "near")).alias("next"))
        jumped = closer.join(labels.select(F.col("node").alias("next"), F.col("label").alias("far")), "next", "left")
        moved = checkpointed(labels.join(jumped, "label").select(
            "node", F.col("label").alias("old"), F.least("next", "far").alias("label")))
        labels = moved.select("node", "label")
        if moved.where(F.col("old") != F.col("label")).isEmpty():
            return labels.withColumnRenamed("label", "component")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: id, n_shingles (size of its set) and component, the smallest id it is linked with.

    Documents are linked if their sets share ``percent`` of all their shingles.
    A-Z count as lower case.  A document without words is linked with nothing;
    repeated rows and rows without an id fall together under that id.
    """
    keyed = docs.select(document_id(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    none = F.lit(0).cast("long")
    signed = checkpointed(
        keyed.select("id", none.alias("version"), none.alias("home"), "text")
        .mapInArrow(_signatures(words), "id long, n_shingles long, content binary, bands array<long>"))
    # Documents with equal sets are one node, named by the smallest id.
    nodes = checkpointed(
        signed.where(F.col("content").isNotNull()).groupBy("content")
        .agg(F.min(F.struct("id", "bands")).alias("first")).select("content", "first.*"))
    buckets = nodes.select("id", F.explode("bands").alias("bucket"))
    sizes = checkpointed(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1))
    shared = checkpointed(buckets.join(sizes, "bucket"))
    weights = checkpointed(shared.groupBy("id").agg(F.sum("members").alias("weight")))
    centres = checkpointed(
        shared.join(weights, "id").groupBy("bucket")
        .agg(F.min("id").alias("low"), F.max(F.struct("weight", -F.col("id"), "id")).getField("id").alias("hub")))
    stars = checkpointed(
        shared.join(centres, "bucket").where(F.col("id") != F.col("low"))
        .select("id", F.explode(F.array("low", "hub")).alias("centre")).where(F.col("id") != F.col("centre"))
        .distinct())
    # A large star is cut into parts that each bring the centre's text along.
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / STAR)).alias("part")
    sizes = checkpointed(stars.groupBy("centre").agg(F.count(F.lit(1)).alias("members")))
    members = checkpointed(stars.join(sizes, "centre").select("centre", part, "id"))
    wanted = members.select("centre", "part", "id", F.lit(False).alias("is_centre")).union(
        members.select("centre", "part").distinct().select("centre", "part", "centre", F.lit(True)))
    links = checkpointed(
        wanted.join(keyed, "id").groupBy("centre", "part").applyInArrow(_compare(words, percent), "a long, b long"))
    groups = components(links)
    more = _remaining(shared, groups, keyed, words, percent)
    if not more.isEmpty():
        groups = components(links.union(more))
    named = checkpointed(
        nodes.select("content", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("content", F.coalesce("component", "id").alias("component")))
    return signed.join(named, "content", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))


def near_digest(docs: DataFrame) -> DataFrame:
    """Per document: size of its set of 3-word shingles, its group at 85 percent, and whether it stays."""
    return near_duplicates(docs, words=3, percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))
