"""Engraving ingest as a file stream over arriving engraver records.

The stream keeps a summary of the valid records of every engraved block (first and latest record
by ``seq``, record count). A micro-batch merges its records into the summaries of the blocks they
name, and applies those to the starting rows of these blocks. However the records are split into
batches, the block table therefore equals the batch ingest of all records so far. Slides of blocks
whose instance the batch changed are cancelled per batch; invalid records go to a quarantine table.

Each batch stores only the summaries, blocks and slides it touched. ``BatchVersions.with_changes``
gives the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.operators import bench, engraving
from labflow.session import materialize
from labflow.sinks import OutputFolder
from labflow.sources.tables import LabTables
from labflow.streaming.runner import BatchVersions, run_until_caught_up, table_stream

STREAM_BLOCK_COLS = ["block_id", "block_inst", "engraved_at", "times_engraved", "status"]


def engraving_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run engraving ingest over the landed engraver files; returns the current block table.

    A record counts however late it lands. Copies (same ``seq``) are told by the stored
    numbers of all records applied so far.
    """
    t = LabTables(spark, data_dir)
    out = OutputFolder(spark, "engraving_stream", out_dir)
    versions = BatchVersions(spark, f"{out.path}/state")
    blocks0, slides0 = t.tracked_blocks, t.tracked_slides

    def on_batch(df: DataFrame, batch_id: int) -> None:
        checked = engraving.validate_engravings(versions.unseen(df, batch_id)).persist()
        quarantined = checked.filter(~F.col("valid"))
        quarantined.write.mode("overwrite").parquet(f"{out.path}/engravings_quarantined/batch_id={batch_id}")
        batch_summary = engraving.engraving_summary(checked.filter(F.col("valid")))
        new = materialize(engraving.engraving_summary(checked.filter(F.col("valid"))))
        touched = new.select("block_id")
        before = versions.changed_rows("engraving_summary", batch_id, new, "block_id", touched)
        summary = versions.write("engraving_summary", batch_id, engraving.merge_engraving_summaries(before, new))
        blocks = versions.write("tracked_blocks", batch_id, engraving.apply_engraving_summary(
            blocks0.join(touched, "block_id", "left_semi"), summary).drop("touched"))
        slides = versions.with_changes("tracked_slides", batch_id, slides0, "slide_id", touched)
        versions.write("tracked_slides", batch_id,
                       bench.cancel_superseded_slides(slides, blocks.select("block_id", "block_inst")).drop("cancelled"))
        versions.commit(batch_id)
        checked.unpersist()

    feed = table_stream(spark, data_dir, "engraver_feed", source, max_files_per_trigger)
    run_until_caught_up(feed, f"{out.path}/_checkpoint", on_batch)
    last = versions.last_committed()
    blocks = blocks0 if last is None else versions.with_changes("tracked_blocks", last + 1, blocks0, "block_id")
    return blocks.select(*STREAM_BLOCK_COLS)
