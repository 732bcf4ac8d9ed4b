"""Prints per technician and quarter hour, counted as bench events stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labflow.functions.timefmt import wall_clock
from labflow.sinks import OutputFolder
from labflow.streaming.runner import BatchVersions, read_if_exists, run_until_caught_up, table_stream

THROUGHPUT_COLS = ["tech", "slot", "print_count"]
THROUGHPUT_SCHEMA = T.StructType([
    T.StructField("tech", T.StringType()), T.StructField("slot", T.TimestampNTZType()),
    T.StructField("print_count", T.LongType()),
])


def nearest_quarter_hour(col):
    """The quarter hour ``c`` with ``c - 7:30 <= col < c + 7:30``, as a wall-clock time."""
    shifted = F.timestamp_add("SECOND", F.lit(450), col)
    return wall_clock(shifted, (F.minute(shifted) / 15).cast("int") * 15, F.lit(0))


def cut_throughput_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream bench events into per-technician quarter-hour print counts.

    Each micro-batch adds the counts of its own new prints, so a print counts however late it
    lands, and a replayed batch rewrites its own counts. Windows that ended before the latest
    print seen are written to ``finished_windows``; one that gains a late print is written again.
    """
    out = OutputFolder(spark, "cut_throughput_stream", out_dir)
    versions = BatchVersions(spark, f"{out.path}/state")
    counts = f"{versions.root}/print_counts"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        # All events are told apart, not only prints: numbers without gaps take little room.
        new = versions.unseen(df.select("seq", "kind", "username", "event_at"), batch_id)
        prints = new.filter(F.col("kind") == "print")
        added = versions.write("print_counts", batch_id, prints.groupBy(
            F.col("username").alias("tech"), nearest_quarter_hour(F.col("event_at")).alias("slot"),
        ).agg(F.count(F.lit(1)).alias("print_count"), F.max("event_at").alias("latest")))
        so_far = spark.read.parquet(counts).filter(F.col("batch_id") <= int(batch_id))
        newest = so_far.agg(F.max("latest").alias("newest"))
        before = so_far.filter(F.col("batch_id") < int(batch_id)).agg(F.max("latest").alias("newest_before"))
        ended = F.timestamp_add("SECOND", F.lit(450), F.col("slot"))
        touched = added.select("slot").distinct().withColumn("touched", F.lit(True))
        finished = (
            _totals(so_far).join(F.broadcast(newest)).join(F.broadcast(before)).join(touched, "slot", "left")
            .filter((ended <= F.col("newest"))
                    & (F.col("touched") | F.col("newest_before").isNull() | (ended > F.col("newest_before"))))
        )
        finished.select(*THROUGHPUT_COLS).write.mode("overwrite").parquet(
            f"{out.path}/finished_windows/batch_id={int(batch_id)}")
        versions.commit(batch_id)

    stream = table_stream(spark, data_dir, "bench_events", source, max_files_per_trigger)
    run_until_caught_up(stream, f"{out.path}/_checkpoint", on_batch)
    written = read_if_exists(spark, counts)
    return spark.createDataFrame([], THROUGHPUT_SCHEMA) if written is None else _totals(written)


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("tech", "slot").agg(F.sum("print_count").alias("print_count")).select(*THROUGHPUT_COLS)
