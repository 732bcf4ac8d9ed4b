"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a third of a sequence are matched greedily, the longest with the
longest partner that still fits, so at most two share a sequence. Shorter ones then go,
longest first, where they leave the smallest gap.

Only lengths matter for this, so the plan is made on the number of documents of each length
(at most one count per possible length) and applied to the documents by their rank among
those of equal length.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labflow.llm.storage import stored, unused_name
from labflow.llm.tokens import load_encoder
from labflow.llm.wordhash import give_back_memory


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Encode whole texts, close each with ``end_id`` and cut those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit token ids). All pieces but the first
    are full. A null or empty text is its end token alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.slice(lo, 500)
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                    ids = np.array(encode(text.as_py() or "") + [end_id], dtype="<u4")
                    head = len(ids) % capacity or capacity
                    cuts = [0, *range(head, len(ids) + 1, capacity)]
                    rows += [(doc_id, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                    names=["doc_id", "piece", "start", "length", "ids"])
            give_back_memory()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


class _Bins:
    """Groups of equally filled sequences, and which ranks of each length go where."""

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self.gaps: list[int] = []
        self.groups: dict[int, list[tuple[int, int]]] = {}
        self.used: dict[int, int] = {}
        self.slots: list[tuple[int, int, int, int, int]] = []

    def open(self, count: int) -> tuple[int, int]:
        self.opened += count
        return self.opened - count, count

    def keep(self, gap: int, first: int, count: int) -> None:
        if count and gap:
            if gap not in self.groups:
                bisect.insort(self.gaps, gap)
                self.groups[gap] = []
            self.groups[gap].append((first, count))

    def put(self, length: int, each: int, first: int, count: int, gap: int) -> int:
        """Put ``each`` documents of one length into each of ``count`` sequences; returns the gap left."""
        if count and each:
            rank = self.used.get(length, 0)
            self.slots.append((length, rank, each, first, self.capacity - gap))
            self.used[length] = rank + each * count
        return gap - each * length

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        at = bisect.bisect_left(self.gaps, length)
        if at == len(self.gaps):
            return None
        gap = self.gaps[at]
        first, count = self.groups[gap].pop()
        if not self.groups[gap]:
            del self.groups[gap], self.gaps[at]
        return gap, first, count


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Place ``counts[length]`` documents of each length into as few sequences as the method finds.

    Each row of the result places a run of documents: those of ``length`` from ``rank`` on,
    ``each`` to a sequence from sequence ``first`` on, at token ``offset``.
    """
    bins, left = _Bins(capacity), {n: c for n, c in counts.items() if c}
    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        fits = bisect.bisect_right(large, capacity - length) - 1
        partner = large[fits] if fits >= 0 else None
        if partner == length and left[length] == 1:
            partner = large[fits - 1] if fits else None
        pairs = 0 if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
        first, count = bins.open(pairs or left[length])
        gap = bins.put(length, 1, first, count, capacity)
        if pairs:
            gap = bins.put(partner, 1, first, count, gap)
            left[partner] -= pairs
        left[length] -= count
        bins.keep(gap, first, count)
        large = [n for n in large if left[n]]
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        todo = left[length]
        while todo:
            gap, first, count = bins.tightest(length) or (capacity, *bins.open(-(-todo // (capacity // length))))
            each = gap // length
            full = min(count, todo // each)
            rest = min(todo - full * each, each) if full < count else 0
            bins.keep(bins.put(length, each, first, full, gap), first, full)
            if rest:
                bins.keep(bins.put(length, rest, first + full, 1, gap), first + full, 1)
            used = full + bool(rest)
            bins.keep(gap, first + used, count - used)
            todo -= full * each + rest
    return pd.DataFrame(bins.slots, columns=["length", "rank", "each", "first", "offset"]).sort_values(["length", "rank"])


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, leaving no gap before it.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); its other columns
    are kept. Repeated rows are packed as often as they occur. An empty table stays empty.
    """
    working = ("rank", "chunk", "chunks", "before", "n")
    aside = {c: unused_name(pieces, f"{c}_") for c in pieces.columns if c.lower() in working}
    if aside:
        packed = pack_pieces(pieces.withColumnsRenamed(aside), capacity)
        return packed.withColumnsRenamed({new: old for old, new in aside.items()})
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    columns = pieces.columns

    # Documents of one length are ranked in about as many chunks as each chunk has documents.
    sizes = pieces.sparkSession.createDataFrame(
        [(n, int(c**0.5) + 1) for n, c in counts.items()], "length long, chunks long")
    dealt = stored(
        pieces.join(F.broadcast(sizes), "length")
        .withColumn("chunk", F.pmod(F.xxhash64("doc_id", "piece"), "chunks")).drop("chunks"),
        "dealt-pieces")
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "chunk").agg(F.count("*").alias("n")).select(
        "length", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "chunk").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("rank", F.row_number().over(inside) - 1)
              .join(stored(starts, "chunk-starts"), ["length", "chunk"])
              .select(*columns, (F.col("rank") + F.col("before")).alias("rank")))

    by_length = {n: g.drop(columns="length").to_numpy().T for n, g in plan.groupby("length")}

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence, offset = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
            for length, at in frame.groupby("length").indices.items():
                rank, each, first, begin = by_length[length]
                ranks = frame["rank"].to_numpy()[at]
                slot = np.searchsorted(rank, ranks, side="right") - 1
                step = ranks - rank[slot]
                sequence[at] = first[slot] + step // each[slot]
                offset[at] = begin[slot] + step % each[slot] * length
            yield frame.drop(columns="rank").assign(sequence_id=sequence, offset=offset)
            give_back_memory()

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(place, f"{kinds}, sequence_id long, offset long")
