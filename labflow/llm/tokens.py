"""Byte-level BPE encoding of whole texts with a public vocabulary file."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = 50_000
BLANKS = re.compile(rf"\s{{{LONG_BLANK}}}")


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """Read a ``tokenizers`` JSON file whose ids follow the order of its merges.

    The file writes each byte as a printable character: printable Latin-1 bytes as
    themselves, all others as the characters from U+0100 on. Added tokens are special ones.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def load_encoder(path: str) -> Callable[[str], list[int]]:
    """A function from a text to its ids in the ``tokenizers`` JSON file ``path``.

    Where a text holds the string of an added token, that token's id stands for it.

    ``tiktoken`` is several times faster than ``tokenizers``, but its split runs out of stack in
    about a million blanks in a row. Texts with long runs of them go to ``tokenizers``.
    """
    encoding = load_encoding(path)

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_BLANK and BLANKS.search(text):
            return _load_tokenizer(path).encode(text, add_special_tokens=False).ids
        return encoding.encode(text, allowed_special="all")

    return encode


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``n_tokens`` of every text in ``docs``; a null text has none. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        for batch in batches:
            lengths = [len(encode(t.as_py() or "")) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], names=["n_tokens"])

    return docs.select("text").mapInArrow(run, "n_tokens long")
