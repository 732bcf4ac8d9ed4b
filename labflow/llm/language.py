"""Language identification by cross-parsing against labelled text.

For every language, a suffix automaton holds the words of a bounded labelled sample. A text is
cut into the longest phrases that occur there, word by word; the language that needs the fewest
phrases, weighed by the size of its sample, wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labflow.llm.wordhash import WORD_BYTES, slices

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1000
LETTERS = WORD_BYTES.copy()
LETTERS[48:58] = False


@dataclass
class Automaton:
    """A suffix automaton. Its next state is 0 where the text has no such phrase.

    Most states go on with one symbol only, ``symbol[state]`` to ``follower[state]``. The first ``forks``
    states have a row of ``step`` instead: ``step[state * width + symbol]`` is the next state.
    """

    symbols: np.ndarray
    width: int
    forks: int
    step: np.ndarray
    symbol: np.ndarray
    follower: np.ndarray
    weight: float

    def next(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        to = np.where(self.symbol[state] == code, self.follower[state], 0)
        fork = np.flatnonzero(state < self.forks)
        to[fork] = self.step[state[fork] * self.width + code[fork]]
        return to


def build_automaton(text: bytes) -> Automaton:
    """The automaton of all phrases of ``text``. State 1 is the start."""
    links, lengths, edges = [0, 0], [0, 0], [{}, {}]
    last = 1
    for c in text:
        state = len(edges)
        edges.append({})
        lengths.append(lengths[last] + 1)
        links.append(1)
        p, last = last, state
        while p and c not in edges[p]:
            edges[p][c] = state
            p = links[p]
        if p:
            q = edges[p][c]
            if lengths[p] + 1 == lengths[q]:
                links[state] = q
            else:
                copy = len(edges)
                edges.append(dict(edges[q]))
                lengths.append(lengths[p] + 1)
                links.append(links[q])
                while p and edges[p].get(c) == q:
                    edges[p][c] = copy
                    p = links[p]
                links[q] = links[state] = copy
    known = sorted(set(text))
    symbols = np.zeros(256, dtype=np.int32)
    symbols[known] = np.arange(1, len(known) + 1)
    width = len(known) + 1
    is_fork = np.array([state < 2 or len(out) > 1 for state, out in enumerate(edges)])
    forks = int(is_fork.sum())
    place = np.empty(len(edges), dtype=np.int32)
    place[np.argsort(~is_fork, kind="stable")] = np.arange(len(edges))
    step = np.zeros((forks, width), dtype=np.int32)
    symbol, follower = np.zeros(len(edges), dtype=np.int16), np.zeros(len(edges), dtype=np.int32)
    for state, out in zip(place.tolist(), edges):
        for c, to in out.items():
            if state < forks:
                step[state, symbols[c]] = place[to]
            else:
                symbol[state], follower[state] = symbols[c], place[to]
    return Automaton(symbols, width, forks, step.ravel(), symbol, follower, float(np.log2(len(text) + 1)))


def phrases(automaton: Automaton, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Into how many longest phrases each word ``data[start:end]``, after a space, falls."""
    step, width = automaton.step, automaton.width
    codes = automaton.symbols[data]
    space = int(automaton.symbols[32])
    order = np.argsort(starts - ends, kind="stable")
    at, left = starts[order], (ends - starts)[order]
    state = np.full(len(at), step[width + space] or 1, dtype=np.int64)
    count = np.ones(len(at), dtype=np.int64)
    live = len(at)
    for i in range(int(left[0]) if len(left) else 0):
        live = int(np.searchsorted(-left, -i, side="left"))
        code = codes[at[:live] + i]
        to = automaton.next(state[:live], code)
        stuck = np.flatnonzero(to == 0)
        count[stuck] += 1
        # A byte that the sample lacks is a phrase of its own.
        to[stuck] = np.maximum(step[width + code[stuck]], 1)
        state[:live] = to
    out = np.empty(len(at), dtype=np.int64)
    out[order] = count
    return out


def train(labelled: DataFrame, docs_per_language: int = 40, max_bytes: int = 60_000) -> dict[str, Automaton]:
    """Automata for every value of ``lang``, from ``text`` of a bounded sample.

    The sample is at most ``docs_per_language`` documents of each language, those with the smallest
    hashes of their ids, and of their distinct words at most ``max_bytes``.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    counts = known.groupBy("lang").agg(F.count("*").alias("n"))
    # Few enough rows pass the first test to rank those of a language in one task.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) / (1 << 31)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("part", "doc_id"))
    chosen = (known.join(F.broadcast(counts), "lang").withColumn("part", part)
              .where(F.col("part") * F.col("n") < 2 * docs_per_language + 20)
              .withColumn("rank", rank).where(F.col("rank") <= docs_per_language).orderBy("lang", "rank"))
    words: dict[str, dict[bytes, None]] = {}
    for row in chosen.collect():
        own = words.setdefault(row["lang"], {})
        for part in slices(pc.utf8_lower(pa.array([row["text"]])), solid_bytes=LETTERS):
            raw = part.data.tobytes()
            own.update(dict.fromkeys(raw[a:b] for a, b in zip(part.starts.tolist(), part.ends.tolist())))
    return {lang: build_automaton((b" " + b" ".join(own))[:max_bytes] + b" ") for lang, own in sorted(words.items()) if own}


def identify(docs: DataFrame, models: dict[str, Automaton]) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``lang_pred`` and
    ``score``, by how large a share the runner-up needs more phrases. A text that is null or has no
    letters is ``und`` with score 0, like every text if there is no model. Ties go to the first
    language in alphabetical order.
    """
    names = list(models)
    shared = docs.sparkSession.sparkContext.broadcast(list(models.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = shared.value
        for batch in (b.slice(lo, SLICE_ROWS) for b in batches for lo in range(0, len(b), SLICE_ROWS)):
            texts = batch.column("text").fill_null("")
            lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            costs = np.full((len(batch), max(len(names), 1)), np.inf)
            for part in slices(pc.utf8_lower(texts), slice_bytes=SLICE_BYTES, solid_bytes=LETTERS) if names else ():
                which, first = pd.factorize(part.hashes())[0], None
                _, first = np.unique(which, return_index=True)
                doc = part.documents()
                for j, automaton in enumerate(automata):
                    cost = phrases(automaton, part.data, part.starts[first], part.ends[first])
                    costs[part.rows, j] = np.bincount(doc, cost[which], minlength=len(part.first) - 1) * automaton.weight
            best = costs.argmin(axis=1)
            low = costs[np.arange(len(batch)), best]
            next_best = np.partition(costs, 1, axis=1)[:, 1] if len(names) > 1 else np.full(len(batch), np.inf)
            lettered &= bool(names)
            with np.errstate(invalid="ignore", divide="ignore"):
                score = np.where(lettered & (next_best > 0), 1 - low / next_best, 0.0)
            found = [names[b] if ok else "und" for b, ok in zip(best, lettered)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(np.nan_to_num(score))],
                names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")
