"""Removal of lines that repeat an earlier line of the corpus, give or take one word.

Two lines are one word apart exactly if they agree after one word of each is left out at the
same place, or if leaving one word out of the longer gives the shorter. So every line's
deletion neighbourhood, the line with each word left out in turn, goes into a table of hashes,
and lines that meet there are compared. Only lines that share their first or last words
with another line can meet, and only those emit their neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labflow.llm.storage import lookup, stored, unused_name
from labflow.llm.wordhash import Slice, SpanHasher, mix, powers, slices

MIN_WORDS = 8
KEPT_ROWS = 512
_BASE = 0xD1342543DE82EF95
_BACK = np.uint64(pow(_BASE, -1, 2**64))


class _Lines:
    """The lines with words in one slice of documents, as ranges of words."""

    def __init__(self, part: Slice):
        self.part = part
        breaks = np.zeros(len(part.data) + 1, dtype=np.int64)
        np.cumsum(part.data == 10, out=breaks[1:])
        self.words = part.hashes()
        doc = part.documents()
        number = breaks[part.starts] - breaks[part.offsets[doc]]
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (number[1:] != number[:-1])
        self.begin = np.flatnonzero(new)
        self.end = np.append(self.begin[1:], len(doc))
        self.doc, self.number = doc[self.begin], number[self.begin].astype(np.int32)
        self.span = SpanHasher(self.words, _BASE)
        self.hashes = self.span(self.begin, self.end)

    def text(self, line: int) -> bytes:
        at, to = self.part.starts[self.begin[line]], self.part.ends[self.end[line] - 1]
        return b" ".join(self.part.data[at:to].tobytes().split())


def _rows(names: list[str], *columns: np.ndarray | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c.view(np.int64) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else c) for c in columns], names=names)


def _half(n: np.ndarray) -> np.ndarray:
    """A quarter to a half of ``n``, in powers of two."""
    return np.left_shift(1, np.maximum(np.log2(np.maximum(n, 2)).astype(np.int64) - 1, 0))


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line with hashes of its first and last words, for its own length and for one word less."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for part in slices(batch.column("text")):
            if not len(part.starts):
                continue
            lines = _Lines(part)
            n = lines.end - lines.begin
            ends = []
            for size in (_half(n), _half(n - 1)):
                salt = mix(size.astype(np.uint64))
                ends += [lines.span(lines.begin, lines.begin + size) ^ salt, lines.span(lines.end - size, lines.end) + salt]
            yield _rows(["line", "doc_id", "number", "n_words", "head", "tail", "head2", "tail2"],
                        lines.hashes, ids[part.rows][lines.doc], lines.number, n.astype(np.int32), *ends)


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines in ``numbers`` with their text and the hashes of all their variants."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        asked = batch.column("numbers")
        for part in slices(batch.column("text")):
            if not len(part.starts):
                continue
            lines = _Lines(part)
            own = asked.slice(part.rows.start, part.rows.stop - part.rows.start)
            doc = np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy()))
            wanted = np.isin((lines.doc.astype(np.int64) << 32) + lines.number, (doc << 32) + own.flatten().to_numpy())
            sums = np.zeros(len(lines.words) + 1, dtype=np.uint64)
            np.cumsum(lines.words * powers(_BASE, len(lines.words)), out=sums[1:])
            unit = powers(int(_BACK), len(lines.words) + 1)
            rows = []
            for i in np.flatnonzero(wanted):
                a, b = lines.begin[i], lines.end[i]
                left_out = mix((sums[a:b] - sums[a] + (sums[b] - sums[a + 1 : b + 1]) * _BACK) * unit[a])
                rows.append((ids[part.rows][lines.doc[i]], lines.number[i], lines.text(i).decode(), left_out.view(np.int64)))
            if rows:
                doc_id, number, text, variants = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_id, pa.int64()), pa.array(number, pa.int32()), pa.array(text), pa.array(variants, pa.list_(pa.int64()))],
                    names=["doc_id", "number", "text", "variants"])


def within_one_word(a: str, b: str) -> bool:
    """Whether at most one word must be replaced, added or left out to make ``a`` into ``b``."""
    x, y = sorted((a.split(), b.split()), key=len)
    if len(y) - len(x) > 1:
        return False
    same = next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), len(x))
    return x[same + (len(x) == len(y)) :] == y[same + 1 :]


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [within_one_word(a.as_py(), b.as_py()) for a, b in zip(batch.column("text"), batch.column("other_text"))]
        yield batch.select(["line", "other"]).filter(pa.array(near, pa.bool_()))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that repeat an earlier one of the whole corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Lines end at a line feed; space
    between words doesn't count, and lines without words repeat nothing. Lines are ordered by
    document id and place. A line repeats an earlier one if its words are the same, or, from
    ``MIN_WORDS`` words on, if one word was replaced, added or left out. Each line is judged on
    the given texts, whether or not the earlier one is itself a repeat.

    Returns ``doc_id`` and ``number`` (from 0) of each repeated line, with ``first_doc_id`` and
    ``first_number`` of the earliest line that it repeats. Rows without an id are ignored.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = stored(texts.mapInArrow(
        _line_rows, "line long, doc_id long, number int, n_words int, head long, tail long, head2 long, tail2 long"), "lines")
    place = F.struct("doc_id", "number")
    firsts = stored(
        lines.groupBy("line").agg(F.min(place).alias("first"), *(F.first(c).alias(c) for c in lines.columns[3:])), "distinct-lines")

    ends = firsts.where(f"n_words >= {MIN_WORDS - 1}").select(
        "line", "first", F.explode(F.array_distinct(F.array("head", "tail", "head2", "tail2"))).alias("end"))
    shared = stored(ends.groupBy("end").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a < b").select("end"), "shared-ends")
    close = stored(ends.join(shared, "end", "left_semi").select("line", "first.*").distinct(), "lines-with-shared-ends")
    asked = lookup(stored(close.groupBy("doc_id").agg(F.collect_list("number").alias("numbers")), "asked-lines"))
    near = stored(
        texts.join(asked, "doc_id").mapInArrow(_neighbourhoods, "doc_id long, number int, text string, variants array<long>")
        .join(close, ["doc_id", "number"]).select("line", F.struct("doc_id", "number").alias("first"), "text", "variants"),
        "close-lines")

    # A key is a variant with the place of the missing word, or a whole line beside variants of any place.
    left_out = near.where(f"size(variants) >= {MIN_WORDS}").select(
        "line", "first", F.posexplode("variants").alias("gap", "variant"))
    replaced = _earliest(left_out.select("line", "first", F.xxhash64("gap", "variant").alias("key")), "replaced-words")
    whole = lookup(stored(near.select(F.col("line").alias("variant"), F.col("first").alias("shorter")), "whole-lines"))
    added = stored(left_out.join(whole, "variant").select("line", "first", "variant", "shorter"), "added-words")
    links = (replaced
             .union(added.where("shorter < first").select("line", F.col("variant").alias("other"), F.col("shorter").alias("other_first")))
             .union(added.where("first < shorter").select(F.col("variant").alias("line"), F.col("line").alias("other"), F.col("first").alias("other_first"))))
    best = stored(links.groupBy("line").agg(F.min(F.struct("other_first", "other")).alias("x")).select("line", "x.*"), "near-lines")
    words = near.select("line", "text")
    checked = (best.join(words, "line").join(words.select(F.col("line").alias("other"), F.col("text").alias("other_text")), "other")
               .select("line", "other", "text", "other_text").mapInArrow(_checked, "line long, other long"))
    earlier = stored(
        firsts.select("line", "first").join(
            checked.join(best.select("line", "other_first"), "line"), "line", "left")
        .select("line", F.coalesce("other_first", "first").alias("earliest")), "earliest-lines")
    return (lines.select("line", "doc_id", "number").join(earlier, "line")
            .where("struct(doc_id, number) > earliest")
            .select("doc_id", "number", F.col("earliest.doc_id").alias("first_doc_id"), F.col("earliest.number").alias("first_number")))


def _earliest(keyed: DataFrame, name: str) -> DataFrame:
    """For each line, the earliest other line with one of its keys, if that comes before it."""
    first = stored(
        keyed.groupBy("key").agg(F.min(F.struct("first", "line")).alias("x"), F.count("*").alias("n")).where("n > 1")
        .select("key", F.col("x.line").alias("other"), F.col("x.first").alias("other_first")), name)
    return keyed.join(lookup(first), "key").where("other_first < first").select("line", "other", "other_first")


def _keep(cut: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, KEPT_ROWS) for whole in batches for at in range(0, len(whole), KEPT_ROWS)):
            texts = []
            for text, gone in zip(batch.column("text"), batch.column(cut)):
                text = text.as_py()
                if text is not None and gone.is_valid:
                    out = set(gone.as_py())
                    text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in out)
                texts.append(text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field("text"), pa.array(texts, batch.schema.field("text").type)).drop_columns([cut])

    return run


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated line cut from its text; all rows and columns stay, whatever their names.

    Rows without an id keep their texts.
    """
    cut = unused_name(docs, "cut")
    gone = lookup(stored(repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("number").alias(cut)), "cut-lines"))
    joined = docs.join(gone.withColumnRenamed("doc_id", unused_name(docs, "id")), docs["doc_id"] == F.col(unused_name(docs, "id")), "left")
    return joined.select(*(docs[c] for c in docs.columns), cut).mapInArrow(_keep(cut), docs.schema)
