"""Training documents that hold passages of a benchmark, also with replaced words.

Spaced seeds find them: fixed masks pick some of ``SPAN`` consecutive words and ignore the
others, so a replaced word under an ignored place leaves the hash as it is. Where a document
and a benchmark item share a hash, the ``WINDOW`` words around it are compared one by one. The
masks meet every pair of windows that differ in up to two words, and items of ``SPAN`` words, which
have a single place for a seed, with any one word replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labflow.llm.storage import lookup, row_key, stored

SPAN = 8
WINDOW = 12
MATCHES = 10
MASKS = ((0, 4, 5, 6, 7), (0, 1, 3, 4, 7), (1, 2, 3, 5, 6))
SEEDS_SENT = 200_000
REACH = WINDOW - SPAN


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits, and an empty word where the text begins or ends otherwise."""
    return F.expr(f"split(lower({text}), '[^\\\\p{{L}}\\\\p{{N}}]+')")


def _seeds(words: str, at: str) -> Column:
    picked = [", ".join(f"{words}[{at} + {i}]" for i in mask) for mask in MASKS]
    return F.expr(f"array({', '.join(f'xxhash64({m}, {p})' for m, p in enumerate(picked))})")


def _around(words: str, at: str) -> Column:
    """The words of every window that holds the seed; NULL beyond the text's ends."""
    return F.expr(f"array({', '.join(f'get({words}, {at} + {i})' for i in range(-REACH, WINDOW))})")


def _placed(table: DataFrame, *columns: str) -> DataFrame:
    places = F.expr(f"IF(size(words) >= {SPAN}, sequence(0, size(words) - {SPAN}), NULL)")
    return table.select(*columns, "words", F.explode(places).alias("at"))


def _overlaps(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``doc_id``, ``passage``, ``window`` and ``matches`` where a document shares words with one of the distinct ``passages``."""
    seeds = stored(_placed(passages, "passage").select(
        "passage", F.least(F.size("words"), F.lit(WINDOW)).alias("window"), _around("words", "at").alias("item"),
        F.explode(_seeds("words", "at")).alias("seed")), "benchmark-seeds")
    placed = _placed(docs.select("doc_id", _words("text").alias("words")), "doc_id")
    probes = placed.select("doc_id", "words", "at", F.explode(_seeds("words", "at")).alias("seed"))
    if seeds.count() <= SEEDS_SENT:
        hits = probes.join(F.broadcast(seeds), "seed").select("doc_id", "passage", "window", "item", _around("words", "at").alias("doc"))
    else:
        known = F.broadcast(seeds.select("seed").distinct())
        met = probes.join(known, "seed", "left_semi").select("doc_id", "seed", _around("words", "at").alias("doc"))
        hits = met.join(seeds, "seed").select("doc_id", "passage", "window", "item", "doc")
    same = "zip_with(doc, item, (a, b) -> IF(a = b, 1, 0))"
    best = f"array_max(transform(sequence(1, {REACH + 1}), i -> aggregate(slice({same}, i, {WINDOW}), 0, (n, x) -> n + x)))"
    # Tested after grouping: a test in the join would make Spark copy every document's words for each seed.
    return (hits.select("doc_id", "passage", "window", F.expr(best).alias("matches"))
            .groupBy("doc_id", "passage", "window").agg(F.max("matches").alias("matches"))
            .where(f"matches * {WINDOW} >= window * {MATCHES}"))


def _items(benchmark: DataFrame) -> DataFrame:
    """The words of every item that is long enough, and ``passage``, which items of the same words share."""
    words = benchmark.select("item_id", F.array_remove(_words("text"), "").alias("words")).where(f"size(words) >= {SPAN}")
    return words.withColumn("passage", F.xxhash64("words"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a training document and a benchmark item that share a passage.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are
    ignored. A passage is shared if ``MATCHES`` of ``WINDOW`` consecutive words agree, place by
    place; an item with fewer words than ``WINDOW`` must agree in the same share of them. Items
    under ``SPAN`` words prove nothing and match nothing, like null or empty texts.

    Returns distinct ``doc_id``, ``item_id`` and ``matches``, the most words that agree in one window.
    Documents are read once. Up to ``SEEDS_SENT`` seeds go to all tasks with the words around them; of more,
    only the hashes do, and the places in documents that have one of these are shuffled to meet the rest.
    """
    items = _items(benchmark)
    found = _overlaps(docs, items.dropDuplicates(["passage"]))
    return (found.join(items.select("item_id", "passage").distinct(), "passage")
            .groupBy("doc_id", "item_id", "window").agg(F.max("matches").alias("matches")).drop("window"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that share a passage with the benchmark.

    Each row is judged by its own text, also where ids repeat or are missing; all columns stay.
    """
    found = _overlaps(docs.select(row_key(docs).alias("doc_id"), docs["text"]), _items(benchmark).dropDuplicates(["passage"]))
    leaked = lookup(stored(found.select(F.col("doc_id").alias("leaked")).distinct(), "leaked-documents"))
    return docs.join(leaked, row_key(docs) == leaked["leaked"], "left_anti")
