"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within ``max_distance`` bits are found by the general pigeonhole principle: the
64 bits are split into parts, each with its own threshold, and thresholds that sum up to
``max_distance - parts + 1`` leave no pair unseen. Bits that vary together share a part, and
dynamic programming picks the thresholds with the fewest expected candidates. Both use bit
statistics of all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labflow.llm.components import components
from labflow.llm.storage import stored
from labflow.llm.wordhash import give_back_memory

PARTS = 3
FULL_BUCKET = 32
_SPREAD = np.uint64(0x0101010101010101)


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is in over half their hashes."""
    words = text.encode().lower().split()
    if not words:
        return 0
    ends = list(accumulate(len(w) + 1 for w in words))
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    starts = [0, *ends[: max(0, len(words) - shingle_words)]]
    hashes = np.array([digest(joined[a : b - 1], 42) for a, b in zip(starts, ends[shingle_words - 1 :] or ends[-1:])],
                      dtype=np.uint64)
    # Each byte of a sum counts one bit of up to 255 hashes.
    cuts = np.arange(0, len(hashes), 255)
    counts = np.empty((8, 8), dtype=np.int64)
    for low in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(low)) & _SPREAD, cuts)
        counts[:, low] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = (2 * counts.ravel() > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` of every whole text. A null text is an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py() or "", shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values, pa.int64())], names=["doc_id", "fingerprint"])
            give_back_memory()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, fingerprint long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each pair of bits, in how many both are set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((64, 64)), 0
        for batch in batches:
            raw = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            n += len(batch)
        values = np.append(both.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(4097, dtype=np.int32)), pa.array(values)], names=["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros(4097, dtype=np.int64)
    for row in cells.collect():
        both[row["cell"]] = row["n"]
    return int(both[-1]), both[:-1].reshape(64, 64)


def split_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the 64 bits into parts of about equal size so that correlated bits stay together."""
    mean = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    tie = np.abs((both / max(n, 1) - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(tie, 0)
    free, groups = list(range(64)), []
    for i in range(parts):
        size = len(free) // (parts - i)
        group = [max(free, key=lambda b: tie[b, free].max(initial=0))]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: tie[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(n: int, both: np.ndarray, groups: list[list[int]], max_distance: int) -> list[int]:
    """Thresholds per part, -1 for none, with the fewest expected probes and candidates."""
    mean = both.diagonal() / max(n, 1)
    costs = []
    for group in groups:
        far = np.array([1.0])  # chance that two fingerprints differ in 0, 1, ... bits of the part
        for b in group:
            p = 2 * mean[b] * (1 - mean[b])
            far = np.append(far, 0) * (1 - p) + np.append(0, far) * p
        probes = np.cumsum([comb(len(group), t) for t in range(max_distance + 1)])
        costs.append([0.0, *(n * (probes + n * np.cumsum(far)[: max_distance + 1]))])
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for t, c in enumerate(cost, start=-1):
                found = (spent + c, [*chosen, t])
                if total + t not in step or found < step[total + t]:
                    step[total + t] = found
        best = step
    return best[max_distance - len(groups) + 1][1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits of each other.

    ``prints`` has distinct ``fingerprint`` values, each with its ``node``. Buckets of a part's
    value that hold few fingerprints are compared pair by pair. Fingerprints of fuller
    buckets are linked through the values halfway between them: two of them are near exactly
    if some value is within half the distance of both, and the work stays proportional to
    their number.
    """
    n, both = bit_statistics(prints)
    groups = split_bits(n, both, PARTS)
    thresholds = allocate(n, both, groups, max_distance)
    rows = []
    for part, (group, most) in enumerate(zip(groups, thresholds)):
        for t in range(most + 1):
            rows += [f"struct({part} AS part, (fingerprint ^ {_signed(flip)}L) & {_signed(group)}L AS value, {t} AS flips)"
                     for flip in combinations(group, t)]
    probes = stored(
        prints.select("fingerprint", "node", F.explode(F.expr(f"array({', '.join(rows)})")).alias("s"))
        .select("fingerprint", "node", "s.*"), "probes")
    size = stored(probes.groupBy("part", "value").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    found = stored(probes.join(size, ["part", "value"]), "shared-probes")
    few = found.where(F.col("size") <= FULL_BUCKET)
    left = few.select("part", "value", F.col("fingerprint").alias("x"), F.col("node").alias("a"))
    right = few.where("flips = 0").select("part", "value", F.col("fingerprint").alias("y"), F.col("node").alias("b"))
    pairs = left.join(right, ["part", "value"]).where(f"a != b AND bit_count(x ^ y) <= {max_distance}").select("a", "b")

    flips = [_signed(f) for t in range(max_distance // 2 + 1) for f in combinations(range(64), t)]
    many = found.where(F.col("size") > FULL_BUCKET).select("fingerprint", "node").distinct()
    halfway = (
        many.select("node", F.explode(F.expr(f"array({', '.join(f'fingerprint ^ {f}L' for f in flips)})")).alias("value"))
        .groupBy("value").agg(F.collect_list("node").alias("nodes")).where("size(nodes) > 1")
        .select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b")).where("a != b"))
    return pairs.union(halfway)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``fingerprint`` and ``component_id``, the smallest id in the group. Texts without words have
    fingerprint zero and are linked like any other. Rows without an id are left out;
    repeated rows are returned as often as they occur. ``max_distance`` must be even.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    prints = stored(fingerprints(docs.where("doc_id IS NOT NULL"), shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = components(near_links(nodes, max_distance))
    labels = stored(nodes.join(groups, "node", "left")
                    .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "labels")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
