"""The stain-order sync kept running as a stream over landed LIS poll files.

Each micro-batch works on the cases that its polls belong to: it applies all polls of those cases so far
to the blocks and slides they had at the start, and replaces what earlier batches stored for them.
Polls landing late or split across batches therefore end in the same tables as one run over the
whole feed, a replayed batch replaces its own rows, and other cases are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labflow.plans.resumed import CaseSync
from labflow.plans.sync import CURSOR, SYNC_SLIDE_COLS
from labflow.sinks import OutputFolder
from labflow.streaming.runner import run_until_caught_up, table_stream


def order_sync_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
                      max_files_per_trigger: int | None = None, cursor=CURSOR) -> DataFrame:
    """Run the order sync over landed poll files; returns the slide table after the latest batch."""
    out = OutputFolder(spark, "order_sync_stream", out_dir)
    sync = CaseSync(spark, data_dir, out.path, cursor, anew=True)

    def on_batch(polls: DataFrame, batch_id: int) -> None:
        sync.run(batch_id, polls)
        sync.commit()

    stream = table_stream(spark, data_dir, "lis_orders", source, max_files_per_trigger)
    run_until_caught_up(stream, f"{out.path}/_checkpoint", on_batch)
    return sync.table("tracked_slides").select(*SYNC_SLIDE_COLS)
