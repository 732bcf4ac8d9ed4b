"""The scanners' JSON files followed as they land, as typed scan rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.schemas import SCAN_LOG
from labflow.session import materialize
from labflow.sinks import OutputFolder
from labflow.sources.records import read_json_lines
from labflow.streaming.runner import BatchVersions, run_until_caught_up


def scan_file_stream(spark: SparkSession, source: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read all JSON lines landed in ``source`` so far; returns the scans and broken lines of all runs.

    Each batch adds its lines to the tables ``scans`` and ``broken_lines``. A line counts once,
    however often and in whichever files it lands: the digests of all earlier lines are stored.
    """
    out = OutputFolder(spark, "scan_file_stream", out_dir)
    versions = BatchVersions(spark, out.path)
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        lines = df.distinct().withColumn("digest", F.sha2("value", 256))
        if versions.last_committed(before=batch_id) is not None:
            earlier = spark.read.parquet(f"{out.path}/lines_seen").filter(F.col("batch_id") < batch_id)
            lines = lines.join(earlier.select("digest"), "digest", "left_anti")
        lines = materialize(lines)
        versions.write("lines_seen", batch_id, lines.select("digest"))
        rows = read_json_lines(lines, SCAN_LOG)
        versions.write("scans", batch_id, rows.filter(F.col("broken_line").isNull()).drop("broken_line"))
        versions.write("broken_lines", batch_id, rows.filter(F.col("broken_line").isNotNull()).select("broken_line"))
        versions.commit(batch_id)

    run_until_caught_up(reader.text(source), f"{out.path}/_checkpoint", on_batch)
    last = versions.last_committed()
    if last is None:
        return read_json_lines(spark.createDataFrame([], "value string"), SCAN_LOG)
    scans, broken = (
        spark.read.parquet(f"{out.path}/{name}").filter(F.col("batch_id") <= last).drop("batch_id")
        for name in ("scans", "broken_lines"))
    return scans.unionByName(broken, allowMissingColumns=True)
