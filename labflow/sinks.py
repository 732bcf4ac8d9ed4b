"""Writers for report exports and job outputs."""

from __future__ import annotations

import posixpath

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from labflow.session import materialize, run_dir

JSON_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"


def write_json_report(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """One JSON object per row, NULLs kept as ``null``; returns the rows read back."""
    (
        rows.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", JSON_TIMESTAMP)
        .option("timestampFormat", JSON_TIMESTAMP)
        .json(path)
    )
    return (
        spark.read.schema(rows.schema)
        .option("timestampNTZFormat", JSON_TIMESTAMP)
        .option("timestampFormat", JSON_TIMESTAMP)
        .json(path)
    )


def write_table(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` (replacing it) and return the stored table.

    Reading the written files back cuts the lineage, so later steps of a job start
    from the stored table rather than recomputing the whole plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class OutputFolder:
    """The folder one job run writes its tables into.

    Defaults to a fresh folder under the session's checkpoint folder; pass ``path`` to
    write somewhere specific (a warehouse location, a test folder).
    """

    def __init__(self, spark: SparkSession, job: str, path: str | None = None):
        self.spark = spark
        self.path = (path or run_dir(spark, job)).rstrip("/")

    def table(self, name: str, df: DataFrame) -> DataFrame:
        return write_table(self.spark, df, f"{self.path}/{name}")

    def append(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Append the rows whose ``key`` the stored table lacks, and return the given rows."""
        path = f"{self.path}/{name}"
        rows = materialize(df)
        try:
            new = rows.join(self.spark.read.schema(df.schema).parquet(path).select(key), key, "left_anti")
        except AnalysisException:
            new = rows
        materialize(new.select(*df.columns)).write.mode("append").parquet(path)
        return rows


def _safe_parts(relative: str) -> list[str]:
    return [p for p in relative.replace("\\", "/").split("/") if p not in ("", ".", "..")]


def write_label_files(labels: DataFrame, root: str) -> None:
    """Write each label ``line`` as its own text file ``{root}/{queue_path}/{file_name}``.

    Label printers watch these folders. The root's URI picks the file system, and one that
    is not supported raises an error before any task starts. A plain path must be a folder that
    every executor can reach (a shared mount). A retried task rewrites the same files with
    the same content.
    """
    fs.FileSystem.from_uri(root)

    def write_partition(rows):
        files, base = fs.FileSystem.from_uri(root)
        for row in rows:
            folder = posixpath.join(base, *_safe_parts(row["queue_path"] or "unrouted"))
            files.create_dir(folder, recursive=True)
            name = "_".join(_safe_parts(row["file_name"])) or "label.txt"
            with files.open_output_stream(posixpath.join(folder, name)) as out:
                out.write((row["line"] + "\n").encode())

    labels.select("queue_path", "file_name", "line").foreachPartition(write_partition)
