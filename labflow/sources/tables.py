"""Batch readers for the tracking database and the LIS, engraver, bench and scan feeds."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.functions.ordered import RANGE
from labflow.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its fixed schema (no inference)."""
    schema = TABLES[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(data_dir, name))
    if fmt == "json":
        return reader.json(f"{data_dir.rstrip('/')}/{name}")
    if fmt == "csv":
        return reader.option("header", "true").csv(f"{data_dir.rstrip('/')}/{name}")
    raise ValueError(f"unsupported format {fmt!r}")


@dataclass
class LabTables:
    """Named access to the tables of one data folder; each scan is built lazily."""

    spark: SparkSession
    data_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def after(self, folder: str, *names: str) -> LabTables:
        """The same tables, with ``names`` as a job stored them in ``folder``."""
        stored = {name: self.spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}") for name in names}
        return LabTables(self.spark, self.data_dir, self._cache | stored)

    def codes(self, code_set: str) -> DataFrame:
        """Rows of one lab code set, with copies removed."""
        return (
            self.lab_codes.filter(F.col("code_set") == code_set)
            .dropDuplicates(["code_set", "code"])
        )


def distinct_events(df: DataFrame) -> DataFrame:
    """Drop repeated feed rows; rows that share ``seq`` are copies of one event, and lie in the same range."""
    return df.dropDuplicates(["seq", *({RANGE} & {*df.columns})])
