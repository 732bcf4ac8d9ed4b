"""Audit trail text: every state change appends one sentence to the row's ``audit`` column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stamp(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def entry(*parts: Column | str) -> Column:
    """One audit sentence built from text and columns; NULL pieces count as empty."""
    cols = [F.lit(p) if isinstance(p, str) else F.coalesce(p.cast("string"), F.lit("")) for p in parts]
    return F.concat(*cols)


def append(existing: Column, sentence: Column) -> Column:
    """``existing`` followed by ``sentence``; a NULL trail is treated as empty, never erased."""
    return F.when(
        existing.isNull() | (existing == ""), sentence
    ).otherwise(F.concat(existing, F.lit(" "), sentence))
