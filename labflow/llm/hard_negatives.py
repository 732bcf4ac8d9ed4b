"""Hard negatives: vectors of other labels that are nearly, but not quite, as close as a positive.

For every anchor, the closest vectors of its own label are its positives, and those of other
labels whose score lies in a window below a positive's score are that positive's negatives. Both
are threshold joins. Vectors are indexed only from the dimension on where the norm of what came
before could reach the threshold; partial scores over the indexed dimensions, plus the norms of
the rest, decide which pairs are computed in full. Thresholds start high and fall until every
window is full or its lower end is reached.

Anchors meet all vectors in blocks, a few blocks first. What those give bounds the thresholds from
below for the many that follow, so that each step sends on few rows for a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labflow.llm.storage import stored

BLOCK_ROWS = 8192
GROWTH = 8
STEP = 8
SLICE = 256
FALLS = (0.9, 0.75, 0.5, 0.25, 0.0)
FOUND = "anchor_id long, window long, vec_id long, score double"
NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _heads(vectors: np.ndarray) -> np.ndarray:
    """Norms of the first 0, STEP, 2 * STEP, ... and of all dimensions."""
    ends = [*range(0, vectors.shape[1], STEP), vectors.shape[1]]
    return np.sqrt(np.cumsum(np.pad(vectors * vectors, ((0, 0), (1, 0))), axis=1)[:, ends])


def _candidates(anchors: np.ndarray, vectors: np.ndarray, norms: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (anchor, vector) that may have a score of the anchor's ``least`` or more."""
    heads = _heads(anchors)
    slack = 1e-9 * heads[:, -1] * norms[:, -1].max()
    reach = ((least - slack) / np.maximum(heads[:, -1], 1e-300)).min()
    # The dimensions before a vector's first indexed one can't reach the threshold alone.
    first = np.maximum((norms < reach).sum(axis=1) - 1, 0)
    for d in range(norms.shape[1] - 1):
        rows = np.flatnonzero(first == d)
        if len(rows):
            bound = anchors[:, d * STEP :] @ vectors[rows, d * STEP :].T + np.outer(heads[:, d], norms[rows, d])
            anchor, at = np.nonzero(bound >= (least - slack)[:, None])
            yield anchor, rows[at]


def _fill(k: int, same_label: bool):
    """The first ``k`` vectors of a block for every window of a block of anchors."""

    def run(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(anchors) and len(vectors):
            ids, labels, data = (vectors.column("vec_id").to_numpy(), vectors.column("label").to_numpy(), _matrix(vectors.column("embedding")))
            asked, names, points = (anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(), _matrix(anchors.column("embedding")))
            windows = anchors.column("windows").combine_chunks()
            owner = np.repeat(np.arange(len(asked)), pc.list_value_length(windows).to_numpy())
            name, low, high = (windows.flatten().field(i).to_numpy() for i in range(3))
            norms = _heads(data)
            furthest = (np.linalg.norm(points, axis=1) * norms[:, -1].max() * (1 + 1e-9))[owner]
            top, low = np.minimum(high, furthest), np.maximum(low, -furthest)
            unfilled = np.flatnonzero(low <= top)
            for fall in FALLS:
                least, still = low + fall * (top - low), []
                for lo in range(0, len(unfilled), SLICE):
                    part = unfilled[lo : lo + SLICE]
                    near, begin, count = np.unique(owner[part], return_index=True, return_counts=True)
                    pairs = [*zip(*_candidates(points[near], data, norms, np.minimum.reduceat(least[part], begin)))]
                    anchor, row = (np.concatenate(p) for p in pairs) if pairs else (near[:0], near[:0])
                    fits = (ids[row] != asked[near[anchor]]) & ((labels[row] == names[near[anchor]]) == same_label)
                    anchor, row = anchor[fits], row[fits]
                    score = np.einsum("ij,ij->i", points[near[anchor]], data[row])
                    # Each pair is held against all windows of its anchor.
                    times = count[anchor]
                    window = part[np.repeat(begin[anchor] - np.cumsum(times) + times, times) + np.arange(times.sum())]
                    row, score = np.repeat(row, times), np.repeat(score, times)
                    fits = (score >= least[window]) & (score <= high[window])
                    order = np.lexsort((ids[row[fits]], -score[fits], window[fits]))
                    window, row, score = (x[fits][order] for x in (window, row, score))
                    full = np.bincount(window, minlength=len(owner))[part] >= k
                    first = np.arange(len(window)) - np.searchsorted(window, window) < k
                    kept = first & np.isin(window, part[full] if fall else part)
                    found.append((asked[owner[window[kept]]], name[window[kept]], ids[row[kept]], score[kept]))
                    still.append(part[~full])
                unfilled = np.concatenate(still) if still else unfilled
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
        return pa.table(columns, names=["anchor_id", "window", "vec_id", "score"])

    return run


def _first(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` finds of every window, numbered from 1."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _threshold_join(anchors: DataFrame, vectors: DataFrame, blocks: int, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` vectors in every window of every anchor, over all ``blocks`` of vectors.

    ``anchors`` has ``vec_id``, ``label``, ``embedding``, ``part`` and ``windows`` with a name, a lowest and a
    highest score each.
    """
    parts = (anchors.agg(F.max("part")).first()[0] or 0) + 1
    best, begin = None, 0
    while begin < blocks:
        end = min(blocks, max(1, begin * GROWTH))
        asked = anchors
        if best is not None:
            # A full window needs no score below its last one.
            full = best.where(F.col("rank") == k).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("least"))
            asked = (anchors.join(full.withColumnRenamed("anchor_id", "vec_id"), "vec_id", "left")
                     .withColumn("windows", F.expr("transform(windows, w -> struct(w.name, greatest(w.low, least[w.name]) AS low, w.high))"))
                     .drop("least"))
        asked = asked.withColumn("block", F.explode(F.sequence(F.lit(begin), F.lit(end - 1))))
        met = vectors.where(F.col("block").between(begin, end - 1)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        found = asked.groupBy("part", "block").cogroup(met.groupBy("part", "block")).applyInArrow(_fill(k, same_label), FOUND)
        best = stored(_first(found if best is None else found.union(best.drop("rank")), k), "window-finds")
        begin = end
    return best


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """For each anchor and each of its first ``positives``, the first ``negatives`` of other labels.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` are some of them. Scores are inner products;
    higher ones come first, ties by the smaller id. A negative's score is between ``low_percent`` and
    ``high_percent`` of the positive's. Other columns are ignored. Rows with a null id, label, vector or
    component, or one that isn't finite, take no part, nor do those with another number of
    dimensions than most. Of rows that share an id, one counts: the smallest by label and vector.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    rows = (vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(
        F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")).alias("x"))
        .groupBy("vec_id").agg(F.min("x").alias("x")).select("vec_id", "x.*"))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, n = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    if not n:
        return vectors.sparkSession.createDataFrame([], NEGATIVES)
    blocks = -(-n // BLOCK_ROWS)
    place = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    filed = stored(rows.where(F.size("embedding") == size).withColumn("block", place), "filed-vectors")

    chosen = filed.join(anchors.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")
    parts = -(-chosen.count() // BLOCK_ROWS) or 1
    chosen = stored(chosen.drop("block").withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int")), "anchors")
    every = F.array(F.struct(F.lit(0).cast("long").alias("name"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    close = _threshold_join(chosen.withColumn("windows", every), filed, blocks, positives, same_label=True)
    windows = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("vec_id").alias("name"), (F.col("score") * low_percent / 100).alias("low"), (F.col("score") * high_percent / 100).alias("high")
    )).alias("windows"))
    hard = _threshold_join(chosen.join(windows, "vec_id"), filed, blocks, negatives, same_label=False)
    scores = close.select("anchor_id", F.col("vec_id").alias("window"), F.col("score").alias("positive_score"))
    return hard.join(scores, ["anchor_id", "window"]).select(
        "anchor_id", F.col("window").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
