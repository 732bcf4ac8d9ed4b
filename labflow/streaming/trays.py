"""Tray sessions and the location board kept current from the scan stream.

A station's scans split into sessions that end at a location or control scan, and a session
always starts Idle. So a micro-batch only replays each station it touches from that station's last
session end before the batch's earliest scan there. Late scans (lower ``seq`` than scans already
seen) are handled the same way: the replay starts before them. :class:`StationLog` keeps the state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labflow.functions.calendar import RunHours
from labflow.functions.timefmt import DEFAULT_AS_OF
from labflow.operators import distribution as dist
from labflow.operators import scans, tray_events
from labflow.plans.desk import SESSION_COLS
from labflow.session import materialize
from labflow.sinks import OutputFolder
from labflow.sources.tables import LabTables
from labflow.streaming.runner import BatchVersions, run_until_caught_up, table_stream


class StationLog:
    """Scans, session ends and tray events of every station, each stored once by the batch that found them.

    A batch adds its own scans, and for each station it touches the session ends and events after
    the session end where its replay began. ``replays`` notes that place, and whatever earlier
    batches stored beyond it no longer counts. Nothing stored is rewritten, so what a batch writes
    depends on its own scans and the open sessions they continue, not on the length of the log.
    """

    def __init__(self, spark: SparkSession, root: str, staff: DataFrame):
        self.spark = spark
        self.versions = BatchVersions(spark, root)
        self.staff = staff

    def _stored(self, name: str, before: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.versions.root}/{name}").filter(F.col("batch_id") < int(before))

    def _current(self, name: str, before: int) -> DataFrame:
        """Rows of ``name`` from batches below ``before`` that no later one of them replaced."""
        later = Window.partitionBy("station").orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
        valid = self._stored("replays", before).select(
            "station", "batch_id", F.min("replay_from").over(later).alias("_valid_to"))
        return (
            self._stored(name, before).join(valid, ["station", "batch_id"])
            .filter(F.col("_valid_to").isNull() | (F.col("seq") <= F.col("_valid_to")))
            .drop("_valid_to", "batch_id")
        )

    def events(self) -> DataFrame | None:
        """All tray events after the latest committed batch, or None before the first."""
        last = self.versions.last_committed()
        return None if last is None else self._current("tray_events", last + 1)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch of raw scans with what follows from them; returns all tray events so far."""
        new = scans.classify_scans(batch).filter(F.col("station").isNotNull())
        first = self.versions.last_committed(before=batch_id) is None
        if not first:
            lowest = batch.agg(F.min("seq")).collect()[0][0]
            seen = self._stored("scans", batch_id).filter(F.col("seq") >= F.lit(lowest))
            new = new.join(seen.select("seq"), "seq", "left_anti").select(*new.columns)
        new = self.versions.write("scans", batch_id, new)
        replays = self.versions.write("replays", batch_id, self._replays(new, batch_id, first))

        earliest = replays.agg(F.min("replay_from")).collect()[0][0]
        redo = (
            self._stored("scans", batch_id + 1).filter(F.col("seq") > F.lit(earliest))
            .join(replays.select("station", "replay_from"), "station")
            .filter(F.col("seq") > F.col("replay_from")).select(*new.columns)
        )
        users = replays.filter(F.col("replay_from") > scans.FIRST_SESSION).select(
            "station", (F.col("replay_from") + 1).alias("seq"), "username")
        attributed = scans.attribute_scans(redo, self.staff, users).persist()
        ends = (F.col("kind") == "control") | ((F.col("kind") == "location") & F.col("attributed"))
        self.versions.write("session_ends", batch_id, attributed.filter(ends).select("station", "seq", "username"))
        # The first replayed session began right after the scan where the replay starts.
        began = F.when(F.col("session.start") == scans.FIRST_SESSION, F.col("replay_from")).otherwise(
            F.col("session.start"))
        events = scans.tray_sessions(attributed).join(replays.select("station", "replay_from"), "station")
        self.versions.write("tray_events", batch_id, events.withColumn(
            "session", F.struct("station", began.alias("start"))).drop("replay_from"))
        attributed.unpersist()
        return self._current("tray_events", batch_id + 1)

    def _replays(self, new: DataFrame, batch_id: int, first: bool) -> DataFrame:
        """Per touched station, the last session end before its earliest new scan and the user after it."""
        touched = new.groupBy("station").agg(F.min("seq").alias("_lowest"))
        nothing = F.lit(scans.FIRST_SESSION).cast("bigint")
        if first:
            return touched.select("station", nothing.alias("replay_from"), F.lit(None).cast("string").alias("username"))
        ends = (
            self._current("session_ends", batch_id).join(touched, "station").filter(F.col("seq") < F.col("_lowest"))
            .groupBy("station").agg(F.max("seq").alias("_end"), F.max_by("username", "seq").alias("username"))
        )
        return touched.join(ends, "station", "left").select(
            "station", F.coalesce("_end", nothing).alias("replay_from"), "username")


def _scan_stream(spark: SparkSession, data_dir: str, source: str | None,
                 max_files_per_trigger: int | None) -> DataFrame:
    # No watermark: a scan is never dropped for arriving late. Copies are removed per
    # batch and against the stored scans (see StationLog).
    return table_stream(spark, data_dir, "scan_log", source, max_files_per_trigger)


STREAM_EVENT_COLS = [c for c in SESSION_COLS if c != "tray_mode"]


def tray_sessions_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the scan stream into tray events; returns all events after the latest batch."""
    t = LabTables(spark, data_dir)
    out = OutputFolder(spark, "tray_sessions_stream", out_dir)
    log = StationLog(spark, f"{out.path}/state", t.lab_staff)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        log.add(df, batch_id)
        log.versions.commit(batch_id)

    stream = _scan_stream(spark, data_dir, source, max_files_per_trigger)
    run_until_caught_up(stream, f"{out.path}/_checkpoint", on_batch)
    events = log.events()
    if events is None:
        events = scans.tray_sessions(scans.attribute_scans(scans.classify_scans(t.scan_log.limit(0)), t.lab_staff))
    return events.select(*STREAM_EVENT_COLS)


BOARD_COLS = ["location", "block_count"]


def board_from_events(t: LabTables, events: DataFrame, as_of: dt.datetime | str, policy: str) -> DataFrame:
    """The location board over the starting fillings and slides with all tray events applied."""
    opened = tray_events.open_distributions(t.tray_fillings, events)
    resolved = tray_events.resolve_fillings(events, opened)
    fillings = tray_events.reassign_trays(opened, resolved)
    slides = tray_events.add_slides_to_trays(t.tracked_slides, resolved)
    hours = RunHours.from_codes(t.lab_codes)
    return dist.location_board(slides, fillings, t.courier_locations, hours, as_of, policy)


def location_board_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
                          max_files_per_trigger: int | None = None, as_of: dt.datetime | str = DEFAULT_AS_OF,
                          policy: str = "inline") -> DataFrame:
    """Keep the location board current from the scan stream; returns the board after the latest batch.

    The board is rebuilt from the fillings and slides after every batch, since a
    moved slide or tray can lower a location's count.
    """
    t = LabTables(spark, data_dir)
    out = OutputFolder(spark, "location_board_stream", out_dir)
    log = StationLog(spark, f"{out.path}/state", t.lab_staff)
    versions = log.versions

    def on_batch(df: DataFrame, batch_id: int) -> None:
        events = materialize(log.add(df, batch_id))
        versions.write("location_board", batch_id, board_from_events(t, events, as_of, policy))
        versions.commit(batch_id)

    stream = _scan_stream(spark, data_dir, source, max_files_per_trigger)
    run_until_caught_up(stream, f"{out.path}/_checkpoint", on_batch)
    last = versions.last_committed()
    if last is None:
        hours = RunHours.from_codes(t.lab_codes)
        board = dist.location_board(t.tracked_slides, t.tray_fillings, t.courier_locations, hours, as_of, policy)
        return board.select(*BOARD_COLS)
    return versions.read("location_board", last).orderBy("sort_value", "location").select(*BOARD_COLS)
