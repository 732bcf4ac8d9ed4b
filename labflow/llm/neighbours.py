"""Nearest neighbours by inner product, searched in learned partitions.

The nearest-neighbour graph of a bounded sample is cut into balanced parts with few edges
between them. A small classifier learns the parts, files every vector under its most probable
one, and sends each query to several of the most probable ones, where all vectors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labflow.llm.sampling import bounded_sample
from labflow.llm.storage import stored

PARTS = 16
NEAR = 10
BLOCK_ROWS = 16_384


@dataclass
class Router:
    """A linear classifier of vectors into parts, and how many parts a query must visit."""

    weights: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Parts from the most to the least probable for each vector."""
        return np.argsort(-(vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ self.weights, axis=1, kind="stable")


def balanced_parts(near: np.ndarray, vectors: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cut a neighbour graph into parts of at most a tenth over equal size.

    Starts from halves of halves along random directions. Nodes then move to the part that holds
    most of their neighbours while it has room.
    """
    n = len(vectors)
    part = np.zeros(n, dtype=np.int64)
    while part.max() + 1 < parts and part.max() + 1 < n:
        for p in range(part.max() + 1):
            own = np.flatnonzero(part == p)
            order = own[np.argsort(vectors[own] @ rng.normal(size=vectors.shape[1]))]
            part[order] = 2 * p + (np.arange(len(order)) >= len(order) // 2)
        part = np.unique(part, return_inverse=True)[1]
    room = int(1.1 * n / parts) + 1 - np.bincount(part, minlength=parts)
    for _ in range(8):
        for i in rng.permutation(n):
            votes = np.bincount(part[near[i]], minlength=parts)
            to = int(np.argmax(np.where((room > 0) | (np.arange(parts) == part[i]), votes, -1)))
            if votes[to] > votes[part[i]]:
                room[part[i]] += 1
                room[to] -= 1
                part[i] = to
    return part


def train_router(sample: np.ndarray, parts: int = PARTS, k: int = 20, recall: float = 0.97) -> Router:
    """Learn the parts of ``sample`` and how many of them hold ``recall`` of its vectors' ``k`` nearest."""
    rng = np.random.default_rng(5)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    scores = (unit @ sample.T).astype(np.float32)
    np.fill_diagonal(scores, -np.inf)
    near = np.argsort(-scores, axis=1)[:, : max(k, NEAR)]
    if len(sample) <= parts:
        return Router(np.zeros((sample.shape[1], 1)), 1)
    part = balanced_parts(near[:, :NEAR], unit, parts, rng)
    weights, target = np.zeros((unit.shape[1], parts)), np.eye(parts)[part]
    for _ in range(300):
        logits = unit @ weights
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        weights -= 20.0 * (unit.T @ (chance - target) / len(unit) + 1e-5 * weights)
    router = Router(weights, parts)
    order = router.ranked(sample)
    rank = np.argsort(order, axis=1)
    reached = np.take_along_axis(rank, order[:, 0][near[:, :k]], axis=1)
    router.probes = int(np.searchsorted(np.cumsum(np.bincount(reached.ravel(), minlength=parts)) / reached.size, recall)) + 1
    return router


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _nearest(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(vectors) and len(queries):
            order = np.argsort(vectors.column("vec_id").to_numpy())
            ids, data = vectors.column("vec_id").to_numpy()[order], _matrix(vectors.column("embedding"))[order]
            # Of equal vectors, only those with the smallest ids can be among the nearest.
            same = np.unique(data, axis=0, return_inverse=True)[1].ravel()
            by = np.argsort(same, kind="stable")
            place = np.arange(len(by)) - np.searchsorted(same[by], same[by])
            kept = np.sort(by[place <= k])
            ids, data = ids[kept], data[kept]
            asked, points = queries.column("vec_id").to_numpy(), _matrix(queries.column("embedding"))
            for lo in range(0, len(points), 256):
                scores = points[lo : lo + 256] @ data.T
                scores[asked[lo : lo + 256, None] == ids] = -np.inf
                least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                for i, row in enumerate(scores):
                    at = np.flatnonzero((row >= least[i] - 1e-9 * (1 + abs(least[i]))) & (row > -np.inf))
                    exact = np.einsum("ij,j->i", data[at], points[lo + i])
                    best = np.lexsort((ids[at], -exact))[:k]
                    found.append((np.full(len(best), asked[lo + i]), ids[at][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, sample: int = 3000) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query, never the query itself.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id. Rows that are null, zero or
    hold null or non-finite numbers take no part, nor do those with another number of dimensions than
    most vectors. Parts are learned from at most ``sample`` vectors; every vector is filed.
    """
    usable = ("vec_id IS NOT NULL AND embedding IS NOT NULL AND "
              "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0)")
    vectors, queries = (t.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(usable) for t in (vectors, queries))
    common = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    vectors, queries = (t.where(F.size("embedding") == size) for t in (vectors, queries))
    chosen = bounded_sample(vectors, "vec_id", sample).toArrow()
    router = train_router(_matrix(chosen.column("embedding")), k=k) if len(chosen) else Router(np.zeros((0, 1)), 1)

    def file(probes: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    parts = router.ranked(_matrix(batch.column("embedding")))[:, :probes].astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(list(parts), pa.list_(pa.int32()))], names=["vec_id", "embedding", "parts"])

        return run

    kinds = f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, parts array<int>"
    filed = stored(vectors.mapInArrow(file(1), kinds).withColumn("part", F.col("parts")[0]).drop("parts"), "filed-vectors")
    sent = stored(queries.mapInArrow(file(router.probes), kinds).withColumn("part", F.explode("parts")).drop("parts"), "sent-queries")

    def blocks(table: DataFrame) -> dict[int, int]:
        return {r["part"]: -(-r["count"] // BLOCK_ROWS) for r in table.groupBy("part").count().collect()}

    def cut(table: DataFrame, own: dict[int, int], others: dict[int, int], name: str, other: str) -> DataFrame:
        """Deal a part's rows into blocks, each to meet every block of the other table."""
        counts = table.sparkSession.createDataFrame(
            [(p, own[p], others[p]) for p in own if p in others], "part int, own int, others int")
        return (table.join(F.broadcast(counts), "part")
                .withColumn(name, F.pmod(F.xxhash64("vec_id"), "own").cast("int"))
                .withColumn(other, F.explode(F.expr("sequence(0, others - 1)"))).drop("own", "others"))

    rows, asked = blocks(filed), blocks(sent)
    keys = ["part", "block", "query_block"]
    near = (cut(filed, rows, asked, "block", "query_block").groupBy(*keys)
            .cogroup(cut(sent, asked, rows, "query_block", "block").groupBy(*keys))
            .applyInArrow(_nearest(k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
