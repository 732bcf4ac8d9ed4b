"""Syncs that continue from stored tables, however the feed is cut into runs."""

import os

import pytest

from labflow.plans import sync

ENDS = ["2026-02-20 12:00:00", "2026-03-10 00:00:00", "2026-12-31 00:00:00"]


def rows(df):
    return sorted(map(str, df.collect()))


def settled(table):
    """Without what a run may still look up for orders that have no slides: the designator of their block."""
    return table.drop("block_label") if "status_date" in table.columns else table


def test_a_second_sync_over_its_own_tables_changes_nothing(spark, sf0001, tmp_path):
    run = sync.SyncRun(spark, sf0001, str(tmp_path / "first"), "order_sync")
    slides = run.write_all()
    state = {name: spark.read.parquet(f"{tmp_path}/first/{name}") for name in ("tracked_blocks", "tracked_slides")}
    again = sync.SyncRun(spark, sf0001, str(tmp_path / "second"), "order_sync", state=state)
    assert rows(again.write_all()) == rows(slides)
    for name in ("tracked_blocks", "stain_orders"):
        first, second = (settled(spark.read.parquet(f"{tmp_path}/{run}/{name}")) for run in ("first", "second"))
        assert rows(second) == rows(first.select(*second.columns))
