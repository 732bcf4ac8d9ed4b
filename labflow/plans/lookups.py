"""Answers about chosen blocks, trays and report links.

The chosen keys filter the tables before anything is grouped, so a lookup of a few keys reads
little, and the rows of one key never depend on which others were asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labflow.functions.barcodes import clean_code
from labflow.functions.calendar import RUN_NAMES
from labflow.functions.timefmt import DEFAULT_AS_OF, ntz_micros
from labflow.operators import scans
from labflow.operators.tray_events import READY
from labflow.plans import reports
from labflow.sources.tables import LabTables


def block_timeline(spark: SparkSession, data_dir: str, blocks: list[str] | None = None) -> DataFrame:
    """Every recorded step of the given blocks (default all), who did it where, and the wait before it."""
    t = LabTables(spark, data_dir)

    def chosen(table: DataFrame) -> DataFrame:
        return table.filter(F.col("block_id").isNotNull() if blocks is None else F.col("block_id").isin(blocks))

    def steps(table: DataFrame, place: int, tie: str | None, event: Column, at: str, user: str, station: str) -> DataFrame:
        return table.filter(F.col(at).isNotNull()).select(
            "block_id", F.lit(place).alias("_place"), (F.col(tie) if tie else F.lit(0)).cast("bigint").alias("_tie"),
            event.alias("event"), F.col(at).alias("happened_at"), F.col(user).alias("username"),
            F.col(station).alias("station"))

    trays = chosen(t.tracked_slides).select("block_id", "distribution_id").distinct().join(
        t.tray_fillings.filter(F.col("status") == READY), "distribution_id")
    rows = (
        steps(chosen(t.tracked_blocks), 0, None, F.lit("Engraved"), "engraved_at", "engraved_by", "workstation")
        .unionByName(steps(chosen(t.action_log), 1, "action_id", F.col("action"), "action_at", "username", "station"))
        .unionByName(steps(trays, 2, "distribution_id", F.lit("ReadyForCourier"), "ready_at", "located_by",
                           "location_station"))
        .withColumn("_micros", ntz_micros(F.col("happened_at")))
    )
    order = Window.partitionBy("block_id").orderBy("happened_at", "_place", "_tie")
    return rows.select(
        "block_id", F.row_number().over(order).alias("step"), "event", "happened_at", "username", "station",
        F.floor((F.col("_micros") - F.lag("_micros").over(order)) / 1_000_000).alias("waited_seconds"),
    )


BLOCK_TIMELINE_SQL = """
WITH s AS (
  SELECT block_id, 0 AS place, 0 AS tie, 'Engraved' AS event, engraved_at AS happened_at, engraved_by AS username,
         workstation AS station FROM tracked_blocks
  UNION ALL SELECT block_id, 1, action_id, action, action_at, username, station FROM action_log
  UNION ALL SELECT b.block_id, 2, f.distribution_id, 'ReadyForCourier', f.ready_at, f.located_by, f.location_station
  FROM (SELECT DISTINCT block_id, distribution_id FROM tracked_slides) b
  JOIN tray_fillings f ON f.distribution_id = b.distribution_id AND f.status = 'Ready For Courier')
SELECT block_id, row_number() OVER w AS step, event, happened_at, username, station,
       (epoch_us(happened_at) - epoch_us(lag(happened_at) OVER w)) // 1000000 AS waited_seconds
FROM s WHERE block_id IS NOT NULL AND happened_at IS NOT NULL
WINDOW w AS (PARTITION BY block_id ORDER BY happened_at, place, tie)
"""


def tray_lookup(spark: SparkSession, data_dir: str, trays: list[str] | None = None) -> DataFrame:
    """The current filling of each given tray, its slides, and how complete their cases are.

    By default the trays scanned to be edited at a distribution desk.
    """
    t = LabTables(spark, data_dir)
    if trays is None:
        given = scans.classify_scans(t.scan_log).filter("kind = 'tray' AND tray_mode = 'edit'").select(
            F.col("code").alias("tray"))
    else:
        given = spark.createDataFrame([(code,) for code in trays], "tray string").select(clean_code(F.col("tray")).alias("tray"))
    given = given.distinct()
    current = (
        t.tray_fillings.withColumn("tray", clean_code(F.col("tray"))).join(given, "tray", "left_semi").groupBy("tray")
        .agg(F.max_by(F.struct("distribution_id", "status", "location_id", "ready_at"), "distribution_id").alias("f"))
        .select("tray", "f.*")
    )
    held = t.tracked_slides.select("slide_id", "block_id", "accession_id", "distribution_id").join(
        current.select("distribution_id"), "distribution_id", "left_semi")
    in_tray = held.groupBy("distribution_id", "accession_id").agg(F.count("*").alias("in_tray"))
    totals = t.tracked_slides.join(held.select("accession_id"), "accession_id", "left_semi").groupBy("accession_id").agg(
        F.count("*").alias("total"))
    slide = F.struct("slide_id", "in_tray", "total", (F.col("total") - F.col("in_tray")).alias("missing"))
    contents = (
        held.join(in_tray.join(totals, "accession_id"), ["distribution_id", "accession_id"], "left")
        .groupBy("distribution_id")
        .agg(F.count("*").alias("slide_count"), F.countDistinct("block_id").alias("block_count"),
             F.sort_array(F.collect_list(slide)).alias("slides"))
    )
    nothing = F.array().cast(contents.schema["slides"].dataType)
    return given.join(current, "tray", "left").join(contents, "distribution_id", "left").select(
        "tray", "distribution_id", "status", "location_id", "ready_at",
        F.coalesce("slide_count", F.lit(0)).alias("slide_count"), F.coalesce("block_count", F.lit(0)).alias("block_count"),
        F.coalesce("slides", nothing).alias("slides"),
    )


def location_link_pages(spark: SparkSession, data_dir: str, hashes: list[str] | None = None,
                        as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What each report link shows: its location's courier-run counts and the slides sent there."""
    given = reports.resolve_locations(spark, data_dir, hashes)
    wanted = given.select("location_id")
    place = F.array_position(F.array(*[F.lit(name) for name in [*RUN_NAMES, "Total"]]), F.col("run"))
    runs = (
        reports.location_run_summary(spark, data_dir, as_of).join(wanted, "location_id", "left_semi")
        .groupBy("location_id")
        .agg(F.sort_array(F.collect_list(F.struct(
            place.alias("place"), F.struct("run", "case_count", "block_count", "slide_count").alias("row")))).alias("runs"))
        .select("location_id", F.col("runs.row").alias("runs"))
    )
    slides = (
        reports.location_slide_details(spark, data_dir, as_of).join(wanted, "location_id", "left_semi")
        .groupBy("location_id")
        .agg(F.sort_array(F.collect_list(F.struct(
            (-ntz_micros(F.col("ready_at"))).alias("newest"), "slide_id",
            F.struct("ready_at", "slide_id", "stain_label", "tray").alias("row")))).alias("slides"))
        .select("location_id", F.col("slides.row").alias("slides"))
    )
    return given.join(runs, "location_id", "left").join(slides, "location_id", "left").select(
        "url_hash", "location_id",
        *[F.coalesce(name, F.array().cast(rows.schema[name].dataType)).alias(name)
          for name, rows in (("runs", runs), ("slides", slides))],
    )
