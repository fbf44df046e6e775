"""Approximate nearest neighbours by cosine, from graphs built with NN-descent.

The vectors are dealt into parts of bounded size, and each part gets a graph of its
own, so that neither a task nor the effort of one walk grows with the table.  A graph
starts from groups of vectors that lie near each other along random directions.  Each
round compares the neighbours of every vector with each other and keeps the nearest,
until few links change.  A query walks every part's graph greedily, from its own place
or the nearest of some entries, and the finds are put together.  Some queries are also
compared with all vectors, and the walks widen until they find what that shows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline.llm.text import checkpointed

#: Vectors in a part, about.
PART = 20_000
#: Links per vector, rounds at most, and the share of links whose change calls for another round.
LINKS, ROUNDS, CHANGE = 32, 5, 0.1
#: Random directions to begin from.
STARTS = 4
#: Vectors compared with each other to begin with.
LEAF = 1_250
#: Found pairs that are gathered before only the nearest are kept.
GATHER = 1_000_000
#: Vectors of a part among which a walk looks for its entry, for each place in its beam.
ENTRIES = 8
#: Queries that are compared with all vectors, and the share of their nearest that a search must find.
JUDGED, RECALL = 200, 0.95


def usable(vector: Column) -> Column:
    """Whether a vector takes part: it is there, has only finite components, and not all are zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.float32)
    rows = rows / np.maximum(np.abs(rows).max(1, keepdims=True), 1e-38)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def _nearest(found: list[tuple], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each of ``n`` vectors' ``LINKS`` nearest different others and their scores; itself, at -2, where there are fewer."""
    row, other, score = (np.concatenate(x) for x in zip(*found))
    _, once = np.unique(row * n + other, return_index=True)
    order = once[np.lexsort((-score[once], row[once]))]
    place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
    order, place = order[place < LINKS], place[place < LINKS]
    near, scores = np.repeat(np.arange(n)[:, None], LINKS, 1), np.full((n, LINKS), -2, np.float32)
    near[row[order], place], scores[row[order], place] = other[order], score[order]
    return near, scores


def _start(unit: np.ndarray, random: np.random.Generator) -> Iterator[tuple]:
    """Halve the vectors along random directions, and compare those in one leaf."""
    todo = [np.arange(len(unit))]
    while todo:
        rows = todo.pop()
        if len(rows) > LEAF:
            todo += np.array_split(rows[np.argsort(unit[rows] @ random.normal(size=unit.shape[1]))], 2)
        elif len(rows) > 1:
            score = unit[rows] @ unit[rows].T
            np.fill_diagonal(score, -2)
            k = min(LINKS, len(rows) - 1)
            near = np.argpartition(-score, k - 1, axis=1)[:, :k]
            yield np.repeat(rows, k), rows[near].ravel(), np.take_along_axis(score, near, 1).ravel()


def _backward(near: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """For each vector up to ``LINKS`` of those that link to it, drawn at random; itself where there are fewer."""
    n = len(near)
    order = random.permutation(near.size)
    order = order[np.argsort(near.ravel()[order], kind="stable")]
    to = near.ravel()[order]
    place = np.arange(len(to)) - np.searchsorted(to, to)
    back = np.repeat(np.arange(n)[:, None], LINKS, 1)
    back[to[place < LINKS], place[place < LINKS]] = order[place < LINKS] // LINKS
    return back


def _descend(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links of unit vectors and their scores, by NN-descent."""
    n, random = len(unit), np.random.default_rng(0)
    near, scores = _nearest([(np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.float32)),
                             *(x for _ in range(STARTS) for x in _start(unit, random))], n)
    own = np.repeat(np.arange(n), LINKS)
    for _ in range(ROUNDS):
        before, found, gathered = own * n + near.ravel(), [], 0
        for rows in np.array_split(np.hstack([near, _backward(near, random)]), n // 256 + 1):
            score = unit[rows] @ unit[rows].transpose(0, 2, 1)
            at, a, b = np.nonzero((score > scores[rows, -1][:, :, None]) & (rows[:, :, None] != rows[:, None, :]))
            found.append((rows[at, a], rows[at, b], score[at, a, b]))
            gathered += len(at)
            if gathered > GATHER:
                near, scores = _nearest([(own, near.ravel(), scores.ravel()), *found], n)
                found, gathered = [], 0
        near, scores = _nearest([(own, near.ravel(), scores.ravel()), *found], n)
        if np.count_nonzero(~np.isin(own * n + near.ravel(), before)) <= CHANGE * near.size:
            break
    return near, scores


def _links(table: pa.Table) -> pa.Table:
    """The graph of one part."""
    table = table.sort_by("node")
    names = table.column("node").to_numpy()
    near, scores = _descend(_matrix(table.column("vector")))
    real = scores.ravel() > -2
    return pa.table({"node": np.repeat(names, LINKS)[real], "other": names[near.ravel()[real]], "score": scores.ravel()[real]})


def _parts(count: int) -> int:
    return max(1, -(-count // PART))


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("node"), F.lit(parts)).cast("int").alias("part")


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """node, other, score: each node's nearest others in its part.  ``nodes`` has ``node`` and a different ``vector`` in each row."""
    return checkpointed(nodes.select("node", "vector", _part(_parts(nodes.count()))).groupBy("part").applyInArrow(
        _links, "node long, other long, score float"))


def cosine(a: Column, b: Column) -> Column:
    """In double precision."""
    def dot(x: Column, y: Column) -> Column:
        products = F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda total, z: total + z)

    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


def _nearest_scores(asked: list, k: int):
    """The ``k`` greatest cosines of each asked vector (query, node, vector) with the others of a batch."""
    names = np.array([row.query for row in asked])
    own = np.array([row.node for row in asked])
    unit = np.array([row.vector for row in asked], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = unit @ _matrix(batch.column("vector")).T.astype(float)
            score[own[:, None] == batch.column("node").to_numpy()] = -2
            best = -np.sort(-score, axis=1)[:, :k]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(names, best.shape[1])), pa.array(best.ravel())], ["query", "score"])
    return run


def wanted_scores(queries: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """query, least, n: of at most ``JUDGED`` queries, the least cosine among their ``k`` nearest other nodes."""
    asked = queries.orderBy(F.xxhash64("query"), "query").limit(JUDGED).select("query", "node", "vector").collect()
    if not asked:
        return queries.select("query", F.lit(0.0).alias("least"), F.lit(0).alias("n")).limit(0)
    best = Window.partitionBy("query").orderBy(F.desc("score"))
    return checkpointed(
        nodes.mapInArrow(_nearest_scores(asked, k), "query long, score double").where(F.col("score") > -1.5)
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
        .groupBy("query").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n")))


def recall(beams: DataFrame, queries: DataFrame, wanted: DataFrame) -> float:
    """The share of the nearest nodes in ``wanted`` that ``beams`` hold; 1 if there are none."""
    others = beams.join(queries.select("query", F.col("node").alias("own")), "query").where(F.col("node") != F.col("own"))
    # Single precision tells scores apart to about seven digits.
    near = others.join(wanted, "query").where(F.col("score") >= F.col("least") - 1e-6)
    found = near.groupBy("query").agg(F.least(F.count(F.lit(1)), F.first("n")).alias("found"))
    totals = wanted.join(found, "query", "left").agg(F.sum("found").alias("found"), F.sum("n").alias("n")).first()
    return (totals.found or 0) / totals.n if totals.n else 1.0


def _walks(beam: int, steps: int, keep: int):
    """The ``keep`` nearest nodes of one part that a walk finds for each query."""
    def run(asked: pa.Table, part: pa.Table) -> pa.Table:
        part = part.sort_by("node")
        names, n, found = part.column("node").to_numpy(), part.num_rows, []
        if not n or not asked.num_rows:
            return pa.table({"query": np.zeros(0, int), "node": np.zeros(0, int), "score": np.zeros(0, np.float32)})
        unit, others = _matrix(part.column("vector")), part.column("others").combine_chunks()
        a, b = np.repeat(np.arange(n), others.value_lengths().to_numpy()), np.searchsorted(names, others.flatten().to_numpy())
        # Links are walked both ways.
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.argsort(a, kind="stable")
        ways = np.split(b[order], np.searchsorted(a[order], np.arange(1, n)))
        entries = np.random.default_rng(0).permutation(n)[:ENTRIES * beam]
        places = np.searchsorted(names, asked.column("node").to_numpy()).clip(max=n - 1)
        for query, place, wanted in zip(asked.column("query").to_numpy(), places, _matrix(asked.column("vector"))):
            score, left = np.full(n, -2, np.float32), np.zeros(n, bool)
            ahead = np.append(entries, place)
            for _ in range(steps + 1):
                score[ahead] = unit[ahead] @ wanted
                best = np.argpartition(-score, beam)[:beam] if beam < n else np.arange(n)
                best = best[(score[best] > -2) & ~left[best]]
                if not len(best):
                    break
                left[best] = True
                new = np.zeros(n, bool)
                new[np.concatenate([ways[i] for i in best])] = True
                ahead = np.flatnonzero(new & (score == -2))
            best = np.argpartition(-score, keep)[:keep] if keep < n else np.arange(n)
            best = best[score[best] > -2]
            found.append((np.full(len(best), query), names[best], score[best]))
        return pa.table(dict(zip(["query", "node", "score"], map(np.concatenate, zip(*found)))))
    return run


def search(queries: DataFrame, nodes: DataFrame, graph: DataFrame, k: int = 5, beam: int = 96,
           steps: int = 6) -> DataFrame:
    """query, node, score: the nearest nodes that greedy walks find for each query, ``beam`` if there are so many.

    ``queries`` has query, vector and ``node``, its own place.  Each step visits the
    neighbours of the nodes in the beam that were not yet visited from.  The beam
    doubles until the walks find ``RECALL`` of the ``k`` nearest nodes of the judged
    queries, or hold all nodes.
    """
    wanted, count = wanted_scores(queries, nodes, k), nodes.count()
    parts = _parts(count)
    ways = graph.groupBy("node").agg(F.collect_list("other").alias("others"))
    index = checkpointed(nodes.join(ways, "node", "left").select(
        "node", "vector", F.coalesce("others", F.array().cast("array<long>")).alias("others"), _part(parts)))
    asked = queries.select("query", "node", "vector", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    while True:
        # Single precision may swap neighbours, so each part gives more than are asked for.
        walks = _walks(beam, steps, max(2 * k + 2, -(-beam // parts)))
        beams = checkpointed(
            asked.groupBy("part").cogroup(index.groupBy("part")).applyInArrow(walks, "query long, node long, score float")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= beam).drop("place"))
        if beam >= count or recall(beams, queries, wanted) >= RECALL:
            break
        beam *= 2
    return beams.select("query", "node").join(nodes, "node").join(
        queries.select("query", F.col("vector").alias("asked")), "query").select(
        "query", "node", cosine(F.col("asked"), F.col("vector")).alias("score"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each query row: query_id, rank, the row's id and the cosine.

    Equal vectors are one node of the graph and all count as results; ties go to
    smaller ids.  Vectors are compared with those of their own length.  Rows without
    an id, repeated ids beyond the first meeting, and vectors that are null, zero or
    not finite take no part.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    # A length without queries has no results.
    asked = rows.groupBy(F.size("vector").alias("n")).agg(F.max("is_query").alias("asked")).where("asked").orderBy("n")
    found = [_nearest_of_length(rows.where(F.size("vector") == n), k, id_column) for n in [r.n for r in asked.collect()] or [0]]
    return reduce(DataFrame.union, found)


def _nearest_of_length(rows: DataFrame, k: int, id_column: str) -> DataFrame:
    """The results of ``rows`` (id, vector, is_query), whose vectors are equally long."""
    nodes = checkpointed(rows.groupBy("vector").agg(F.min("id").alias("node")).select("node", "vector"))
    members = rows.select("id", "vector", "is_query").join(nodes, "vector").select("id", "node", "is_query")
    members = checkpointed(members.distinct())
    graph = neighbour_graph(nodes)
    queries = members.where("is_query").select(F.col("id").alias("query"), "node")
    found = search(checkpointed(queries.join(nodes, "node").select("query", "node", "vector")), nodes, graph, k)
    # Of equal vectors only the smallest ids can be among the results.
    salted = Window.partitionBy("node", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy("id")
    whole = Window.partitionBy("node").orderBy("id")
    first = (members.select("id", "node").withColumn("n", F.row_number().over(salted)).where(F.col("n") <= k + 1)
             .withColumn("n", F.row_number().over(whole)).where(F.col("n") <= k + 1).drop("n"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (
        found.join(checkpointed(first), "node").where(F.col("id") != F.col("query"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_column), "score"))
