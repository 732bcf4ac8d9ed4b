"""Stored intermediate tables: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labflow.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    A table that is read again starts a new plan, so a join on it shuffles both of its
    sides, and Spark can then split the partitions of a key that holds many rows.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Ids with a few numbers each; about 50 bytes a row in memory.
LOOKUP_ROWS = 1_000_000


def lookup(ids: DataFrame) -> DataFrame:
    """A stored table of ids to join to whole texts: sent to all tasks if it is small, so that texts stay where they are."""
    return F.broadcast(ids) if ids.count() <= LOOKUP_ROWS else ids


def row_key(docs: DataFrame) -> Column:
    """Tells documents apart by id and text, also where ids repeat or are missing. Equal rows share a key."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, made longer until no column of the table has it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
