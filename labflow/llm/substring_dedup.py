"""Removal of word passages that an earlier document already holds.

The method is a relative Lempel-Ziv parse: every document is factored greedily against
blocks of all earlier documents, and factors of at least ``window`` words are duplicates.

The reference blocks are indexed by anchors. An anchor is the word sequence of ``GRAM``
words with the smallest hash in some window, so equal windows have equal anchors wherever
they stand. A block is an anchor with all words that share a window with it. A document's
block that an earlier document holds whole lies inside a factor. Where the anchor is known
but the block is not, a factor begins or ends nearby, and the windows there are compared
one by one. Only one document for each distinct block takes part in that comparison, so
thousands of copies cost no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labflow.llm.storage import stored
from labflow.llm.wordhash import Slice, SpanHasher, mix, slices, sliding

GRAM = 8
_TOP = np.uint64(2**64 - 1)


class _Grams:
    """Hashes of the grams and windows of one slice, and the smallest gram of each window."""

    def __init__(self, part: Slice, window: int):
        words = part.hashes()
        self.part, self.window, self.n = part, window, len(words)
        self.doc = part.documents()
        self.one, self.two = SpanHasher(words, 0xD1342543DE82EF95), SpanHasher(mix(words), 0xDA942042E4DD58B5)
        at = np.arange(self.n - GRAM + 1)
        self.grams = self.one(at, at + GRAM)
        self.lowest = sliding(self.grams, window - GRAM + 1, np.minimum)
        starts = np.arange(len(self.lowest))
        self.whole = starts + window <= part.first[self.doc[starts] + 1]

    def anchors(self) -> np.ndarray:
        pad = np.zeros(self.window - GRAM, dtype=np.uint64)
        inside = np.concatenate([pad, np.where(self.whole, self.lowest, np.uint64(0)), pad])
        top = sliding(inside, self.window - GRAM + 1, np.maximum)
        return np.flatnonzero((self.grams == top) & (top > 0))

    def blocks(self, at: np.ndarray) -> np.ndarray:
        """Hashes of the anchors' blocks; a block cut short by the text's end counts as another one."""
        doc = self.doc[at]
        begin = np.maximum(self.part.first[doc], at - self.window + GRAM)
        end = np.minimum(self.part.first[doc + 1], at + self.window)
        shape = ((at - begin) * 2 * self.window + (end - at)).astype(np.uint64)
        return mix(self.two(begin, end) + mix(shape))


def _anchor_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for part in slices(batch.column("text")):
                if len(part.starts) < window:
                    continue
                found = _Grams(part, window)
                at = found.anchors()
                doc = found.doc[at]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found.grams[at].view(np.int64)),
                        pa.array(found.blocks(at).view(np.int64)),
                        pa.array(ids[part.rows][doc]),
                        pa.array((at - part.first[doc]).astype(np.int32)),
                    ],
                    names=["gram", "block", "doc_id", "place"],
                )

    return run


def _window_rows(window: int):
    """Every window whose smallest gram stands at one of the document's places in ``edges``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            edges = batch.column("edges")
            for part in slices(batch.column("text")):
                if len(part.starts) < window:
                    continue
                found = _Grams(part, window)
                own = edges.slice(part.rows.start, part.rows.stop - part.rows.start)
                counts = np.diff(own.offsets.to_numpy())
                at = own.flatten().to_numpy() + np.repeat(part.first[:-1], counts)
                asked = np.full(len(found.grams), _TOP)
                asked[at] = found.grams[at]
                near = sliding(asked, window - GRAM + 1, np.minimum)
                start = np.flatnonzero(found.whole & (near == found.lowest))
                doc = found.doc[start]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found.one(start, start + window).view(np.int64)),
                        pa.array(found.two(start, start + window).view(np.int64)),
                        pa.array(ids[part.rows][doc]),
                        pa.array((start - part.first[doc]).astype(np.int32)),
                    ],
                    names=["window", "check", "doc_id", "start"],
                )

    return run


def factors(n_words: int, window: int, inner: np.ndarray | None, starts: np.ndarray | None) -> list[tuple[int, int]]:
    """Parse one document from left to right into its duplicate spans.

    ``inner`` holds the places of anchors whose whole block is known, ``starts`` the first
    words of known windows. Each factor takes in the next known window for as long as one
    begins inside it or right behind it.
    """
    known = []
    if inner is not None and len(inner):
        known += [(max(0, a - window + GRAM), min(a, n_words - window) + window) for a in inner.tolist()]
    if starts is not None and len(starts):
        known += [(s, s + window) for s in starts.tolist()]
    spans: list[tuple[int, int]] = []
    for begin, end in sorted(known):
        if spans and begin <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((begin, end))
    return spans


def _parse(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.slice(lo, 500)
                rows = []
                inner, starts = part.column("inner"), part.column("starts")
                for i, text in enumerate(part.column("text")):
                    words = (text.as_py() or "").encode().split()
                    n, spans = len(words), []
                    if inner[i].is_valid or starts[i].is_valid:
                        lists = [x[i].values.to_numpy() if x[i].is_valid else None for x in (inner, starts)]
                        spans = factors(n, window, *lists)
                        kept, last = [], 0
                        for begin, end in spans:
                            kept += words[last:begin]
                            last = end
                        words = kept + words[last:]
                    rows.append((n, [{"begin": a, "end": b} for a, b in spans], b" ".join(words).decode()))
                n, spans, kept = zip(*rows)
                span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(spans, pa.list_(span)),
                     pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "spans", "kept_text"],
                )

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut every word that lies in a ``window``-word passage which a document with a smaller id also has.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    document: ``doc_id``, ``n_words``, ``spans`` (removed word ranges, end excluded) and
    ``kept_text`` (the other words, joined by one space). Passages are judged on the given
    texts, not on what is left of them, and copies inside one document stay. A null text has
    no words. Rows without an id are returned whole and match nothing. Repeated rows of one
    document are treated alike.
    """
    if window < 2 * GRAM:
        raise ValueError(f"window must be at least {2 * GRAM} words")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchors = texts.where("doc_id IS NOT NULL").mapInArrow(
        _anchor_rows(window), "gram long, block long, doc_id long, place int")
    shared = stored(
        anchors.groupBy("gram")
        .agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.min("block").alias("x"), F.max("block").alias("y"))
        .where("a < b").select("gram", F.expr("x < y").alias("varied")),
        "shared-anchors")
    known = stored(anchors.join(shared, "gram"), "anchors")
    first = stored(known.groupBy("gram", "block").agg(F.min("doc_id").alias("first_doc")), "reference-blocks")
    marks = stored(
        known.join(first, ["gram", "block"]).where("doc_id > first_doc OR varied")
        .groupBy("doc_id").agg(
            F.collect_list(F.expr("IF(doc_id > first_doc, place, NULL)")).alias("inner"),
            F.collect_list(F.expr("IF(doc_id = first_doc, place, NULL)")).alias("edges")),
        "marks")
    windows = stored(
        texts.join(marks.where("size(edges) > 0").select("doc_id", "edges"), "doc_id")
        .mapInArrow(_window_rows(window), "window long, check long, doc_id long, start int"),
        "windows")
    repeated = stored(
        windows.groupBy("window", "check").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc").drop("last_doc"),
        "repeated-windows")
    starts = (windows.join(repeated, ["window", "check"]).where("doc_id > first_doc")
              .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))
    found = stored(marks.where("size(inner) > 0").select("doc_id", "inner").join(starts, "doc_id", "full"), "duplicates")
    return texts.join(found, "doc_id", "left").mapInArrow(
        _parse(window), "doc_id long, n_words long, spans array<struct<begin:int,end:int>>, kept_text string")
