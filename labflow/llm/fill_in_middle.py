"""Documents rearranged so that a model learns to fill in a missing middle.

A document is a piece table: descriptors (buffer, start, length) over two buffers that never
change, the text's bytes and the sentinels. Cutting splits descriptors, and an arrangement
permutes them and puts sentinels between, so texts are copied once, when the output is written.
The inverse permutation gives the text back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_BYTES = 8 << 20
TEXT, SENTINELS = 0, 1

# Parts of a document in the order in which a form writes them: 0 prefix, 1 middle, 2 suffix.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}

Piece = tuple[int, int, int]


@dataclass(frozen=True)
class Arrangement:
    """How documents are cut: by chance, but always alike for the same ``seed`` and id.

    ``percent`` of the texts are rearranged, and ``spm_percent`` of those begin with their suffix.
    ``sentinels`` stand before prefix, suffix and middle; they must not overlap one another.
    """

    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    percent: int = 100
    spm_percent: int = 50
    seed: int = 7

    def buffer(self) -> bytes:
        return "".join(self.sentinels).encode()

    def sentinel(self, part: int) -> Piece:
        """The descriptor of the sentinel before a part."""
        number = (0, 2, 1)[part]
        sizes = [len(s.encode()) for s in self.sentinels]
        return SENTINELS, sum(sizes[:number]), sizes[number]

    def draws(self, doc_id: int) -> list[int]:
        """Four numbers below 2**32 that depend on the seed and the id alone."""
        digest = hashlib.sha256(f"{self.seed}:{doc_id}".encode()).hexdigest()
        return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def line_ends(text: bytes) -> np.ndarray:
    """The end of every line, its line feed included."""
    ends = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def cut(pieces: list[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """Split a list of descriptors ``at`` bytes from its start."""
    before: list[Piece] = []
    for i, (buffer, start, length) in enumerate(pieces):
        if at < length:
            return before + [(buffer, start, at)] * (at > 0), [(buffer, start + at, length - at), *pieces[i + 1 :]]
        before.append((buffer, start, length))
        at -= length
    return before, []


def arrange(parts: list[list[Piece]], form: str, how: Arrangement) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    return [piece for part in ORDERS[form] for piece in (how.sentinel(part), *parts[part])]


def parts_of(output: bytes, form: str, how: Arrangement) -> list[Piece]:
    """The inverse of :func:`arrange`: where prefix, middle and suffix stand in an output."""
    found: list[Piece] = [(TEXT, 0, 0)] * 3
    marks = {part: how.sentinels[(0, 2, 1)[part]].encode() for part in ORDERS[form]}
    end = len(output)
    for part in reversed(ORDERS[form]):
        at = output.rindex(marks[part], 0, end)
        found[part] = (TEXT, at + len(marks[part]), end - at - len(marks[part]))
        end = at
    return found


def stream(pieces: list[Piece], buffers: tuple[bytes, bytes]) -> Iterator[memoryview]:
    """The bytes that descriptors stand for, without joining them."""
    for buffer, start, length in pieces:
        yield memoryview(buffers[buffer])[start : start + length]


def digest(pieces: list[Piece], buffers: tuple[bytes, bytes]) -> str:
    """The hex SHA-256 of what the descriptors stand for."""
    total = hashlib.sha256()
    for part in stream(pieces, buffers):
        total.update(part)
    return total.hexdigest()


def _characters(text: bytes) -> int:
    return len(text) - int(np.count_nonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) == 0x80))


def _rearranged(doc_id: int | None, text: bytes, how: Arrangement) -> tuple[list[Piece], dict]:
    ends = line_ends(text)
    n, whole = len(ends), [(TEXT, 0, len(text))]
    row = {"n": n, "form": "plain", "prefix_chars": None, "middle_chars": None}
    if doc_id is None or not text or any(s.encode() in text for s in how.sentinels):
        return whole, row
    first, second, chance, order = how.draws(doc_id)
    if chance % 100 >= how.percent:
        return whole, row
    a, b = (int(ends[k - 1]) if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, rest = cut(whole, a)
    middle, suffix = cut(rest, b - a)
    row |= {"form": "spm" if order % 100 < how.spm_percent else "psm",
            "prefix_chars": _characters(text[:a]), "middle_chars": _characters(text[a:b])}
    return arrange([prefix, middle, suffix], row["form"], how), row


def _batches(rows: Iterator[tuple[int, dict]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``BATCH_BYTES``; each row comes with its size."""
    held, size = [], 0
    for own, row in rows:
        held.append(row)
        size += own
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def rearrange(docs: DataFrame, how: Arrangement = Arrangement()) -> DataFrame:
    """Every whole document with a middle part moved to its end, behind sentinels.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are cut between lines. A text
    stays as it is (form ``plain``) if it is null or empty, has no id, or holds a sentinel. Repeated rows
    give repeated results.

    Returns ``doc_id``, ``n`` (lines), ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and ``middle_chars``
    (NULL if plain), ``output`` and ``output_sha256``, the digest taken piece by piece.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.large_string()), ("output_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, dict]]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.large_binary())):
                    buffers = (text.as_py() or b"", how.buffer())
                    pieces, row = _rearranged(doc_id.as_py(), buffers[0], how)
                    output = b"".join(stream(pieces, buffers))
                    yield len(output), row | {"doc_id": doc_id.as_py(), "output": output, "output_sha256": digest(pieces, buffers)}

        return _batches(rows(), schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")


def restore(arranged: DataFrame, how: Arrangement = Arrangement()) -> DataFrame:
    """Add ``text``, rebuilt from ``output`` and ``form`` alone; all other columns but ``output`` stay."""
    kept = [c for c in arranged.columns if c not in ("output", "text")]
    fields = T.StructType([*(arranged.schema[c] for c in kept), T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for output, form in zip(batch.column("output").cast(pa.large_binary()), batch.column("form")):
                output, form = output.as_py(), form.as_py()
                if form in ORDERS:
                    output = b"".join(stream(parts_of(output, form, how), (output, b"")))
                texts.append(output)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(texts, pa.large_binary()).cast(pa.large_string())], names=[*kept, "text"])

    return arranged.select(*kept, "output").mapInArrow(run, fields)
