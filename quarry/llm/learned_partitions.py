"""Nearest neighbours over learned partitions.

A neighbour graph of sampled vectors is cut into parts of equal size, so that
neighbours stay together. A small classifier learns the parts from the vectors.
It files every vector under its likeliest part and sends each query to several,
where exact distances rank the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import stored, table

#: Vectors that the graph and the classifier are fitted on at most, taken by the hash of their ids.
SAMPLE = 10_000
#: Vectors in a part, about, and the most parts that the sample can teach.
PART_VECTORS, MOST_PARTS = 1000, 64
#: Share of a query's probability that the parts it is sent to must hold, and the fewest parts.
COVERED, LEAST_PROBES = 0.99, 4
#: Vectors that one task ranks, and queries it ranks them for, at most about.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000
#: Queries whose products with a block are held at once.
_QUERIES_AT_ONCE = 16


def neighbour_graph(vectors: np.ndarray, neighbours: int = 10) -> np.ndarray:
    """The nearest other vectors of each one, by exact distance, in blocks."""
    norms = (vectors ** 2).sum(axis=1)
    out = []
    for i in range(0, len(vectors), 200):
        distance = norms - 2 * vectors[i:i + 200] @ vectors.T
        distance[np.arange(len(distance)), np.arange(i, i + len(distance))] = np.inf
        out.append(np.argpartition(distance, neighbours - 1, axis=1)[:, :neighbours].copy())
    return np.concatenate(out)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, *, slack: float = 1.1, rounds: int = 20,
                   seed: int = 3) -> np.ndarray:
    """Cut the graph into parts of near-equal size with few edges between them.

    Starts from the nearest of some random vectors. In each round vectors move
    to the part that most of their neighbours are in, the keenest first, as long
    as it has room.
    """
    random, count = np.random.default_rng(seed), len(vectors)
    room = int(np.ceil(slack * count / parts))
    centres = vectors[random.choice(count, parts, replace=False)]
    near = (centres ** 2).sum(axis=1) - 2 * vectors @ centres.T
    part, sizes = np.full(count, -1), np.zeros(parts, int)
    for i in np.argsort(near.min(axis=1), kind="stable"):
        for p in np.argsort(near[i], kind="stable"):
            if sizes[p] < room:
                part[i] = p
                sizes[p] += 1
                break
    edges = np.concatenate([np.stack([np.repeat(np.arange(count), graph.shape[1]), graph.ravel()], 1),
                            np.stack([graph.ravel(), np.repeat(np.arange(count), graph.shape[1])], 1)])
    for _ in range(rounds):
        pull = np.zeros((count, parts), np.int32)
        np.add.at(pull, (edges[:, 0], part[edges[:, 1]]), 1)
        gain = pull.max(axis=1) - pull[np.arange(count), part]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            to = int(pull[i].argmax())
            if sizes[to] < room and random.random() < 0.7:  # neighbours that swap places would do so for ever
                sizes[part[i]] -= 1
                sizes[to] += 1
                part[i] = to
                moved += 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives each part's probability for a vector."""

    scale: float
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        score = np.maximum(vectors * self.scale @ w1 + b1, 0) @ w2 + b2
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def fit_router(vectors: np.ndarray, targets: np.ndarray, *, hidden: int = 128, epochs: int = 30, seed: int = 5) -> Router:
    """Learn the share of each part among a vector's neighbours (rows of ``targets``), by Adam."""
    random = np.random.default_rng(seed)
    scale = 1 / max(float(vectors.std()), 1e-12)
    sizes = (vectors.shape[1], hidden, targets.shape[1])
    layers = [random.normal(0, (2 / sizes[0]) ** 0.5, sizes[:2]), np.zeros(hidden),
              random.normal(0, (1 / hidden) ** 0.5, sizes[1:]), np.zeros(sizes[2])]
    means, squares, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        order = random.permutation(len(vectors))
        for i in range(0, len(order), 128):
            x, y = vectors[order[i:i + 128]] * scale, targets[order[i:i + 128]]
            inner = np.maximum(x @ layers[0] + layers[1], 0)
            wrong = (Router(1.0, tuple(layers)).probabilities(x) - y) / len(x)
            back = wrong @ layers[2].T * (inner > 0)
            step += 1
            for k, gradient in enumerate((x.T @ back, back.sum(axis=0), inner.T @ wrong, wrong.sum(axis=0))):
                means[k] += 0.1 * (gradient - means[k])
                squares[k] += 0.001 * (gradient ** 2 - squares[k])
                layers[k] -= 0.003 * means[k] / (1 - 0.9 ** step) / (np.sqrt(squares[k] / (1 - 0.999 ** step)) + 1e-8)
    return Router(scale, tuple(layers))


def fit_partitions(vectors: np.ndarray, parts: int) -> Router:
    """Cut the neighbour graph of the sample and learn where vectors belong."""
    vectors = np.unique(vectors, axis=0) if vectors.size else vectors
    parts = max(1, min(parts, len(vectors) // 20))
    if parts == 1:
        return Router(1.0, (np.zeros((vectors.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)))
    graph = neighbour_graph(vectors)
    part = balanced_parts(vectors, graph, parts)
    targets = np.zeros((len(vectors), parts))
    np.add.at(targets, (np.repeat(np.arange(len(vectors)), graph.shape[1]), part[graph].ravel()), 1 / graph.shape[1])
    targets = (targets + np.eye(parts)[part]) / 2
    return fit_router(vectors, targets)


def usable_vectors(rows: DataFrame, *, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of rows with an id and a finite vector other than zero, of the commonest length."""
    vectors = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    length = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("vector") == (length.n if length else 0))


def _routed(vectors: DataFrame, router: Router) -> DataFrame:
    """``vectors`` with ``part``, where each is filed, and ``probes``, the parts to search for its neighbours."""
    shared = vectors.sparkSession.sparkContext.broadcast(router)  # one small network
    schema = T.StructType([*vectors.schema, *T.StructType.fromDDL("part int, probes array<int>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            chance = shared.value.probabilities(_matrix(batch.column("vector")))
            order = np.argsort(-chance, axis=1, kind="stable").astype(np.int32)
            needed = (np.cumsum(np.take_along_axis(chance, order, 1), axis=1) < COVERED).sum(axis=1) + 1
            probes = [row[:max(LEAST_PROBES, n)] for row, n in zip(order, needed)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(order[:, 0]), pa.array(probes, pa.list_(pa.int32()))], names=schema.names)

    return vectors.mapInArrow(run, schema)


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: np.ndarray, own: np.ndarray, wanted: np.ndarray, neighbours: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each wanted vector, its nearest ``vectors`` by index, with all ties, and their exact distances.

    ``own`` has the index of a vector to leave out, or -1. Squared lengths and products give
    distances that are right but for rounding; only what these leave possible is measured.
    """
    with np.errstate(over="ignore", invalid="ignore"):  # what isn't a number here is measured
        squares = np.einsum("ij,ij->i", vectors, vectors)
        for start in range(0, len(wanted), _QUERIES_AT_ONCE):
            some = wanted[start:start + _QUERIES_AT_ONCE]
            for vector, skip, about in zip(some, own[start:], squares - 2 * (some @ vectors.T)):
                if skip >= 0:
                    about[skip] = np.inf
                possible = np.arange(len(vectors))
                if len(vectors) > neighbours:
                    rounding = 1e-10 * (squares.max() + vector @ vector)
                    possible = np.flatnonzero(~(about > np.partition(about, neighbours - 1)[neighbours - 1] + rounding))
                possible = possible[possible != skip]
                distance = np.sqrt(((vectors[possible] - vector) ** 2).sum(axis=1))
                limit = np.partition(distance, neighbours - 1)[neighbours - 1] if len(distance) > neighbours else np.inf
                near = (distance <= limit) & (distance < np.inf)
                yield possible[near], distance[near]


def _ranked(queries: DataFrame, candidates: DataFrame, neighbours: int) -> DataFrame:
    """The nearest candidates of each query within each part and block, by exact distance."""
    kind = candidates.schema["id"].dataType
    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("query_id", kind),
                           T.StructField("vec_id", kind), T.StructField("score", T.DoubleType())])

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [*([np.zeros(0, np.int64)] for _ in range(3)), [np.zeros(0)]]
        if left.num_rows and right.num_rows:
            rows, ids, vectors = right.column("row").to_numpy(), right.column("id").to_numpy(), _matrix(right.column("vector"))
            queries, names = (left.column(c).to_numpy() for c in ("query", "query_id"))
            order = np.argsort(rows)
            place = order[np.minimum(np.searchsorted(rows, queries, sorter=order), len(rows) - 1)]
            own = np.where(rows[place] == queries, place, -1)
            for query, name, (near, distance) in zip(queries, names, nearest(vectors, own, _matrix(left.column("wanted")), neighbours)):
                first = np.lexsort((ids[near], distance))[:neighbours]
                for column, values in zip(found, (np.full(len(first), query), np.full(len(first), name), ids[near[first]], distance[first])):
                    column.append(values)
        return pa.table(dict(zip(schema.names, map(np.concatenate, found))))

    return queries.groupBy("asked_part", "asked_block", "asked_turn").cogroup(
        candidates.groupBy("part", "block", "turn")).applyInArrow(run, schema)


def _sampled(vectors: DataFrame, sample: int) -> DataFrame:
    """The first ``sample`` different vectors by the hash of their ids. Only ids are compared to find where these end."""
    place = F.xxhash64("id")
    last = vectors.select(place.alias("place")).distinct().orderBy("place").limit(sample).agg(F.max("place")).first()[0]
    return vectors.where(place <= F.lit(last)).select("id", "vector").distinct().orderBy(place, "id", "vector").limit(sample).select("vector")


def nearest_neighbours(rows: DataFrame, queries: Column, *, key: str = "vec_id", vector: str = "embedding",
                       neighbours: int = 10, sample: int = SAMPLE) -> DataFrame:
    """The nearest other rows of every row that the condition ``queries`` (over ``id``) picks.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean
    distance; ties go to the smaller id. All usable vectors are indexed; at most
    ``sample`` of them teach the parts. Vectors that are null, zero, not finite
    or of an uncommon length take no part, nor do rows without an id. Rows that
    share an id stay apart: each asks for itself and can be found by the others.
    """
    vectors = stored(usable_vectors(rows, key=key, vector=vector).withColumn("row", F.monotonically_increasing_id()), "vectors")
    count = vectors.count()
    chosen = _sampled(vectors, sample).toPandas()
    matrix = np.array(chosen.vector.tolist(), float) if len(chosen) else np.zeros((0, 0))
    router = fit_partitions(matrix, min(MOST_PARTS, 1 + count // PART_VECTORS))
    filed = stored(_routed(vectors, router), "filed-vectors")

    asked = filed.where(queries).select(
        F.col("row").alias("query"), F.col("id").alias("query_id"), F.col("vector").alias("wanted"), F.explode("probes").alias("part"))
    blocks = filed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    turns = asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("turns"))
    cut = F.broadcast(blocks.join(turns, "part"))  # MOST_PARTS rows at most

    def one(key: str, n: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(n)).cast("int")

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    near = _ranked(
        asked.join(cut, "part").select("query", "query_id", "wanted", F.col("part").alias("asked_part"),
                                       each("blocks").alias("asked_block"), one("query", "turns").alias("asked_turn")),
        filed.join(cut, "part").select("row", "id", "vector", "part", one("row", "blocks").alias("block"),
                                       each("turns").alias("turn")), neighbours)
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0)
