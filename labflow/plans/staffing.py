"""Reports for staffing and bottlenecks: actions per day, bench waits, slides without a tray, turnaround."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labflow.functions.timefmt import DEFAULT_AS_OF, ntz_micros, ts_lit
from labflow.sources.tables import LabTables


def _at_least(share: float, value: str) -> Column:
    """The smallest value that at least ``share`` of the group's values do not exceed."""
    return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {value})")


def action_log_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per day, action and user."""
    log = LabTables(spark, data_dir).action_log
    return log.groupBy(F.to_date("action_at").alias("day"), "action", "username").agg(F.count("*").alias("action_count"))


ACTION_LOG_DAILY_SQL = """
SELECT CAST(action_at AS DATE) AS day, action, username, count(*) AS action_count
FROM action_log GROUP BY ALL
"""


def embed_to_cut_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait from a block's last embedding before its first print to that print, per department and day."""
    t = LabTables(spark, data_dir)
    log = t.action_log.select("block_id", "action", "action_at")
    cut = log.filter(F.col("action") == "SlidesPrintedOffBlock").groupBy("block_id").agg(F.min("action_at").alias("cut_at"))
    waits = (
        log.filter(F.col("action") == "Embedded").join(cut, "block_id").filter("action_at <= cut_at")
        .groupBy("block_id", "cut_at").agg(F.max("action_at").alias("embedded_at"))
        .withColumn("minutes", (ntz_micros(F.col("cut_at")) - ntz_micros(F.col("embedded_at"))) / 60e6)
    )
    names = t.codes("department").select(F.col("code").alias("department_id"), F.col("name").alias("department"))
    return (
        waits.join(t.tracked_blocks.select("block_id", "department_id"), "block_id", "left")
        .groupBy("department_id", F.to_date("cut_at").alias("day"))
        .agg(F.count("*").alias("block_count"), F.percentile("minutes", F.lit(0.5)).alias("median_minutes"),
             _at_least(0.9, "minutes").alias("p90_minutes"))
        .join(names, "department_id", "left")
        .select("department_id", "day", "department", "block_count", "median_minutes", "p90_minutes")
    )


EMBED_TO_CUT_LATENCY_SQL = """
WITH cut AS (SELECT block_id, min(action_at) AS cut_at FROM action_log WHERE action = 'SlidesPrintedOffBlock' GROUP BY 1),
w AS (SELECT c.block_id, c.cut_at, (epoch_us(c.cut_at) - epoch_us(max(a.action_at))) / 60e6 AS m
      FROM cut c JOIN action_log a ON a.block_id = c.block_id AND a.action = 'Embedded' AND a.action_at <= c.cut_at GROUP BY c.block_id, c.cut_at),
d AS (SELECT DISTINCT code, name FROM lab_codes WHERE code_set = 'department')
SELECT b.department_id, CAST(w.cut_at AS DATE) AS day, d.name AS department, count(*) AS block_count,
       median(w.m) AS median_minutes, quantile_disc(w.m, 0.9) AS p90_minutes
FROM w LEFT JOIN tracked_blocks b ON b.block_id = w.block_id LEFT JOIN d ON d.code = b.department_id
GROUP BY ALL
"""


def slides_awaiting_tray(spark: SparkSession, data_dir: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Printed slides in no tray filling, oldest first, per location of their department."""
    t = LabTables(spark, data_dir)
    waiting = t.tracked_slides.filter(
        F.col("printed") & F.col("distribution_id").isNull() & ~F.col("status").eqNullSafe("Canceled")
        & (F.col("printed_at").isNull() | (F.col("printed_at") <= ts_lit(as_of))))
    oldest = [F.col("printed_at").asc_nulls_last(), F.col("slide_id")]
    return (
        waiting.join(t.department_locations, "department_id", "left")
        .withColumn("place", F.row_number().over(Window.partitionBy("location_id").orderBy(*oldest)))
        .withColumn("waiting_minutes", F.floor((ntz_micros(ts_lit(as_of)) - ntz_micros(F.col("printed_at"))) / 60_000_000))
        .select("slide_id", "location_id", "place", "block_id", "stain_label", "printed_at", "waiting_minutes")
        .orderBy(F.col("location_id").asc_nulls_last(), "place")
    )


SLIDES_AWAITING_TRAY_SQL = """
SELECT s.slide_id, d.location_id,
       row_number() OVER (PARTITION BY d.location_id ORDER BY s.printed_at NULLS LAST, s.slide_id) AS place,
       s.block_id, s.stain_label, s.printed_at,
       (epoch_us(TIMESTAMP '2026-02-16 19:00:00') - epoch_us(s.printed_at)) // 60000000 AS waiting_minutes
FROM tracked_slides s LEFT JOIN department_locations d ON d.department_id = s.department_id
WHERE s.printed AND s.distribution_id IS NULL AND s.status IS DISTINCT FROM 'Canceled'
  AND (s.printed_at IS NULL OR s.printed_at <= TIMESTAMP '2026-02-16 19:00:00')
ORDER BY d.location_id NULLS LAST, place
"""


def order_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from stain order to courier hand-off, per department and stain, with the orders still open."""
    t = LabTables(spark, data_dir)
    ready = t.tray_fillings.filter((F.col("status") == "Ready For Courier") & F.col("ready_at").isNotNull()).select(
        "distribution_id", "ready_at")
    orders = (
        t.tracked_slides.filter(F.col("order_link").isNotNull() & ~F.col("status").eqNullSafe("Canceled"))
        .join(ready, "distribution_id", "left").groupBy("order_link")
        .agg(F.min("department_id").alias("department_id"), F.min("stain_id").alias("stain_id"),
             F.bool_and(F.col("ready_at").isNotNull()).alias("complete"),
             ((ntz_micros(F.max("ready_at")) - ntz_micros(F.min("ordered_at"))) / 3600e6).alias("hours"))
        .withColumn("hours", F.when(F.col("complete"), F.col("hours")))
        .filter(~F.col("complete") | (F.col("hours") >= 0))
    )
    return orders.groupBy("department_id", "stain_id").agg(
        F.count_if("complete").alias("order_count"), F.count_if(~F.col("complete")).alias("open_count"),
        F.percentile("hours", F.lit(0.5)).alias("median_hours"), _at_least(0.9, "hours").alias("p90_hours"))


ORDER_TURNAROUND_SQL = """
WITH o AS (
  SELECT s.order_link, min(s.department_id) AS department_id, min(s.stain_id) AS stain_id,
         bool_and(f.ready_at IS NOT NULL) AS complete, (epoch_us(max(f.ready_at)) - epoch_us(min(s.ordered_at))) / 3600e6 AS h
  FROM tracked_slides s LEFT JOIN tray_fillings f
    ON f.distribution_id = s.distribution_id AND f.status = 'Ready For Courier'
  WHERE s.order_link IS NOT NULL AND s.status IS DISTINCT FROM 'Canceled' GROUP BY 1)
SELECT department_id, stain_id, count(*) FILTER (complete) AS order_count, count(*) FILTER (NOT complete) AS open_count,
       median(h) FILTER (complete) AS median_hours, quantile_disc(h, 0.9) FILTER (complete) AS p90_hours
FROM o WHERE NOT complete OR h >= 0 GROUP BY ALL
"""
