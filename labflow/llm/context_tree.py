"""Language-model scores of texts by context-tree weighting over bytes.

Every byte is eight binary decisions. Each decision is estimated after the previous 0, 1, ...
``DEPTH`` bytes with the Krichevsky-Trofimov rule, and the estimates of all depths are mixed with
the weights that context-tree weighting gives them on the training text.

Texts are scored as tokens: words in lower case (A to Z) and one end. As bytes, a space follows
every word and a line feed ends the text, so the bytes tell where each token ends. This lets the
tree's probability of a whole token be mixed once more, with the token's share of the training
tokens: short contexts predict spelling well, but not which words are common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labflow.llm.storage import stored
from labflow.llm.wordhash import Slice, give_back_memory, slices

DEPTH = 5
GROUP_BYTES = 16 << 20
GROUP_GRAMS = 1 << 18
GRAM_BYTES = 1 << 19
TREE_SHARE = 0.8
LN10 = np.log(10)


def byte_grams(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts as scored: its token, and the byte (lowest) with the ``DEPTH`` before it.

    Tokens are numbered by place: all words first, then the end of each document.
    """
    doc, sizes = part.documents(), part.ends - part.starts
    docs = len(part.first) - 1
    ends = np.cumsum(np.bincount(doc, sizes + 1, minlength=docs).astype(np.int64) + 1) - 1
    begins = np.cumsum(sizes + 1) - sizes - 1 + doc
    word = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    text = np.full(int(ends[-1]) + 1, 32, dtype=np.uint64)
    text[begins[word] + inside] = part.data[part.starts[word] + inside]
    text[ends] = 10
    token = np.empty(len(text), dtype=np.int64)
    token[ends] = len(sizes) + np.arange(docs)
    token[text != 10] = np.repeat(np.arange(len(sizes)), sizes + 1)
    lengths = np.diff(ends, prepend=-1)
    place = np.arange(len(text)) - np.repeat(ends - lengths + 1, lengths)
    grams = text.copy()
    for back in range(1, DEPTH + 1):
        grams[back:] |= np.where(place[back:] >= back, text[:-back], np.uint64(0)) << np.uint64(8 * back)
    return token, grams


def _counts(group: pa.Table) -> pa.Table:
    counts = _group_counts(group)
    give_back_memory()
    return counts


def _merged(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its counts."""
    keys, counts = (np.concatenate(x) for x in zip(*rows))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _places(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each of ``keys`` stands in ``known``, which is in order. Many keys are found sooner in order too."""
    order, at = np.argsort(keys), np.empty(len(keys), dtype=np.int64)
    at[order] = np.searchsorted(known, keys[order])
    return at


def _add_counts(rows: list[tuple[np.ndarray, np.ndarray]], keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the weights of ``keys`` to ``rows``, which never hold much more than twice the distinct keys.

    Returns the distinct values of ``keys``, and which of them each is.
    """
    which, distinct = pd.factorize(keys)
    distinct = distinct.view(np.int64)
    rows.append((distinct, np.bincount(which, weights, minlength=len(distinct)).astype(np.int64)))
    if sum(len(k) for k, _ in rows[1:]) >= len(rows[0][0]):
        rows[:] = [_merged(rows)]
    return distinct, which.astype(np.int32)


def _group_counts(group: pa.Table) -> pa.Table:
    """The distinct words and grams of a group of documents, with their number in training documents."""
    learn = group.column("learn").to_numpy()
    words, grams = [], []
    for part in slices(group.column("text"), lower=True, slice_bytes=GRAM_BYTES):
        learned, doc = learn[part.rows], part.documents()
        _add_counts(words, part.hashes(), learned[doc])
        token, found = byte_grams(part)
        _add_counts(grams, found, learned[np.append(doc, np.arange(len(part.first) - 1))[token]])
    (words, own_words), (grams, own_grams) = _merged(words), _merged(grams)
    return pa.table({"part": np.full(len(words) + len(grams), group.column("part")[0].as_py(), dtype=np.int32),
                     "gram": np.repeat([False, True], [len(words), len(grams)]),
                     "key": np.append(words, grams), "own": np.append(own_words, own_grams)})


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after three steps up so that it also holds for one half."""
    y = x + 3
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(x * (x + 1) * (x + 2))


class _Nodes:
    """Nodes of one depth: the counts after their context, and how they mix with deeper contexts.

    ``below`` is the log probability that the deeper contexts give to the same decisions, None at full depth.
    """

    def __init__(self, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.seen = zeros + ones > 0
        self.one = (ones + 0.5) / (zeros + ones + 1)
        own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
        self.total = np.where(self.seen, own if below is None else np.logaddexp(own, below) - np.log(2), 0.0)
        self.weight = np.ones(len(own)) if below is None else np.exp(own - np.logaddexp(own, below))

    def mix(self, node: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """The chance of a one at each ``node``, given that after deeper contexts (NaN: never seen)."""
        own, weight = self.one[node], self.weight[node]
        mixed = np.where(np.isnan(chance), own, weight * own + (1 - weight) * chance)
        return np.where(self.seen[node], mixed, chance)


def _deep_nodes(grams: np.ndarray, n: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit ``k`` of each gram's lowest byte after contexts of ``DEPTH`` to two bytes, whose grams are all here.

    Returns the chance of a one for each gram, and for each node of depth two one of its grams and its log probability.
    """
    bit = (grams >> np.uint64(7 - k)) & np.uint64(1)
    chance, nodes, deeper = np.full(len(grams), np.nan), None, None
    for depth in range(DEPTH, 1, -1):
        node, keys = pd.factorize((grams & np.uint64((1 << (8 * depth + 8)) - 1)) >> np.uint64(8 - k))
        ones, both = np.bincount(node, n * bit, minlength=len(keys)), np.bincount(node, n, minlength=len(keys))
        below = None
        if nodes is not None:
            above = np.empty(len(nodes.total), dtype=np.int64)
            above[deeper] = node
            below = np.bincount(above, nodes.total, minlength=len(keys))
        nodes, deeper = _Nodes(both - ones, ones, below), node
        chance = nodes.mix(node, chance)
    example = np.empty(len(nodes.total), dtype=np.int64)
    example[deeper] = np.arange(len(grams))
    return chance, example, nodes.total


def _short_node(grams: np.ndarray, k: int) -> np.ndarray:
    """The number, below 2 ** 16, of a node after one byte; its lowest byte is that of the node after none."""
    prefix = np.uint64(1 << k) | ((grams & np.uint64(255)) >> np.uint64(8 - k))
    return ((grams & np.uint64(0xFF00)) | prefix).astype(np.int64)


def _short_counts(group: pa.Table) -> pa.Table:
    grams, n = group.column("key").to_numpy().view(np.uint64), group.column("n").to_numpy().astype(float)
    zeros, ones, below = (np.zeros(1 << 16) for _ in range(3))
    for k in range(8):
        node, bit = _short_node(grams, k), (grams >> np.uint64(7 - k)) & np.uint64(1)
        ones += np.bincount(node, n * bit, minlength=1 << 16)
        zeros += np.bincount(node, n * (1 - bit.astype(float)), minlength=1 << 16)
        _, example, total = _deep_nodes(grams, n, k)
        below += np.bincount(node[example], total, minlength=1 << 16)
    node = np.flatnonzero(zeros + ones)
    return pa.table({"node": node, "zeros": zeros[node], "ones": ones[node], "below": below[node]})


def gram_scores(grams: DataFrame) -> DataFrame:
    """``key`` and ``score``: the log10 probability of each gram's lowest byte after its other bytes.

    ``grams`` has distinct values of ``key``, and ``n``, how often training texts have each; 0 for those only to
    be scored. Every context of the training texts counts.

    Grams are grouped by the two bytes before the lowest, so a group has all it needs of contexts
    from there on. Shorter contexts have fewer than 2 ** 17 nodes, which all tasks get.
    """
    groups = grams.count() // GROUP_GRAMS + 1
    dealt = grams.withColumn("deal", F.expr(f"pmod(xxhash64(key & {0xFFFF00}L), {groups}L)")).groupBy("deal")
    sums = (dealt.applyInArrow(_short_counts, "node long, zeros double, ones double, below double")
            .groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toArrow())
    zeros, ones, below = (np.zeros(1 << 16) for _ in range(3))
    for name, values in (("zeros", zeros), ("ones", ones), ("below", below)):
        values[sums.column("node").to_numpy()] = sums.column(name).to_numpy()
    one_byte = _Nodes(zeros, ones, below)
    no_byte = _Nodes(*(x.reshape(256, 256).sum(axis=0) for x in (zeros, ones, one_byte.total)))
    shared = grams.sparkSession.sparkContext.broadcast((one_byte, no_byte))

    def run(group: pa.Table) -> pa.Table:
        one_byte, no_byte = shared.value
        grams, n = group.column("key").to_numpy().view(np.uint64), group.column("n").to_numpy().astype(float)
        score = np.zeros(len(grams))
        for k in range(8):
            node = _short_node(grams, k)
            chance = no_byte.mix(node & 255, one_byte.mix(node, _deep_nodes(grams, n, k)[0]))
            chance = np.nan_to_num(chance, nan=0.5)
            score += np.log10(np.where((grams >> np.uint64(7 - k)) & np.uint64(1) == 1, chance, 1 - chance))
        return pa.table({"key": group.column("key"), "score": score})

    return dealt.applyInArrow(run, "key long, score double")


def in_groups(texts: DataFrame, groups: int) -> DataFrame:
    """``texts`` with ``part``, one of ``groups`` numbers. Groups are of like size however the ids are spread."""
    return texts.withColumn("part", F.expr(f"CAST(pmod(xxhash64(doc_id), {groups}L) AS INT)"))


def score(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every whole text with models learned from the rows where ``learn`` is true.

    ``docs`` has ``doc_id`` and ``text``; other columns are only there for ``learn``. A null text is an
    empty one, which is its end alone. Rows without an id are left out.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (log10 probability by word frequency, add-one smoothed) and ``score`` (by the model).

    Word counts and contexts are too many to send to every task. Documents are dealt by hash into
    groups of about ``GROUP_BYTES`` of text, and a group gets what its own words and bytes need.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    size = texts.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count_if("learn").alias("ends")).first()
    texts = in_groups(texts, (size["bytes"] or 0) // GROUP_BYTES + 1)
    counts = stored(texts.groupBy("part").applyInArrow(_counts, "part int, gram boolean, key long, own long"), "text-counts")

    # A word has one row for each group of documents, so even a frequent one fits a window.
    same = Window.partitionBy("key")
    words = stored(
        counts.where("NOT gram")
        .select("part", "key", "own", F.sum("own").over(same).alias("total"),
                (F.row_number().over(same.orderBy("part")) == 1).alias("first")),
        "word-counts")
    seen = words.agg(F.sum("own").alias("tokens"), F.count_if(F.col("first") & (F.col("total") > 0)).alias("words")).first()
    ends = size["ends"]
    tokens, distinct = (seen["tokens"] or 0) + ends, seen["words"] + (ends > 0)
    # A group counts its own words itself; the others' share is sent where there is one.
    elsewhere = words.where("total != own").select("part", F.lit(False).alias("gram"), "key", F.col("total").cast("double").alias("value"))
    grams = counts.where("gram")
    scored = stored(gram_scores(stored(grams.groupBy("key").agg(F.sum("own").alias("n")), "byte-grams")), "gram-scores")
    needed = elsewhere.union(grams.join(scored, "key").select("part", "gram", "key", F.col("score").alias("value")))

    def group_scores(left: pa.Table, right: pa.Table) -> pa.Table:
        learned = left.column("learn").to_numpy()
        is_gram, keys, values = (right.column(c).to_numpy() for c in ("gram", "key", "value"))
        order = np.argsort(keys[is_gram])
        known_grams, gram_values = keys[is_gram][order], values[is_gram][order]
        rows = []
        own = [_add_counts(rows, p.hashes(), learned[p.rows][p.documents()])
               for p in slices(left.column("text"), lower=True, slice_bytes=GRAM_BYTES)]
        known_words, totals = _merged(rows)
        totals[_places(known_words, keys[~is_gram])] = values[~is_gram]
        scale = np.log10(tokens + distinct + 1)
        end = np.log10(ends + 1) - scale
        found = []
        for p, (distinct_words, which) in zip(slices(left.column("text"), lower=True, slice_bytes=GRAM_BYTES), own):
            doc, words, docs = p.documents(), len(p.starts), len(p.first) - 1
            total = totals[_places(known_words, distinct_words)][which]
            frequency = np.log10(total + 1) - scale
            owner, grams = byte_grams(p)
            code, grams = pd.factorize(grams)
            tree = np.bincount(owner, gram_values[_places(known_grams, grams.view(np.int64))][code], minlength=words + docs)
            # Frequency says nothing of words that training texts lack: the tree alone spells them.
            known = np.append(np.where(total > 0, frequency, -np.inf), np.full(docs, end))
            mixed = np.logaddexp(tree * LN10 + np.log(TREE_SHARE), known * LN10 + np.log(1 - TREE_SHARE)) / LN10
            found.append((np.bincount(doc, minlength=docs) + 1, np.bincount(doc, total > 0, minlength=docs) + (ends > 0),
                          np.bincount(doc, frequency, minlength=docs) + end, np.bincount(np.append(doc, np.arange(docs)), mixed, minlength=docs)))
        n_tokens, n_known, base, scores = (np.concatenate(x) for x in zip(*found))
        return pa.table({
            "doc_id": left.column("doc_id"), "n_tokens": n_tokens, "n_known": n_known.astype(np.int64),
            "train_tokens": np.full(len(left), tokens), "base_score": base, "score": scores})

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        scores = group_scores(left, right)
        give_back_memory()
        return scores

    kinds = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("part").cogroup(needed.groupBy("part")).applyInArrow(run, kinds)

