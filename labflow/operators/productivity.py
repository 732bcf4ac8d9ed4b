"""Technician throughput at the cutting bench, from the print times of slides."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labflow.functions.timefmt import ts_lit


def _window(start: dt.datetime | str, end: dt.datetime | str, inclusive_end: bool) -> Column:
    upper = F.col("printed_at") <= ts_lit(end) if inclusive_end else F.col("printed_at") < ts_lit(end)
    return (F.col("printed_at") >= ts_lit(start)) & upper


def seconds_of_day(col: Column) -> Column:
    return F.hour(col) * 3600 + F.minute(col) * 60 + F.floor(F.second(col)).cast("int")


def quarter_hour_slot(col: Column) -> Column:
    """Seconds since midnight rounded to the nearest quarter hour; 23:52:30 and later give 86400."""
    return (F.floor((seconds_of_day(col) + 450) / 900) * 900).cast("int")


def blocks_by_tech(slides: DataFrame, start, end, inclusive_end: bool = False) -> DataFrame:
    """Distinct blocks printed per technician; a missing name is reported as 'Unknown'."""
    return (
        slides.filter(_window(start, end, inclusive_end))
        .groupBy(F.coalesce(F.col("printed_by"), F.lit("Unknown")).alias("tech"))
        .agg(F.countDistinct("block_id").alias("block_count"))
    )


def slides_by_tech(slides: DataFrame, start, end) -> DataFrame:
    """Slides printed per technician, both window ends included."""
    return (
        slides.filter(_window(start, end, True))
        .groupBy(F.col("printed_by").alias("tech"))
        .agg(F.count(F.lit(1)).alias("slide_count"))
    )


def block_cut_times(slides: DataFrame, start, end) -> DataFrame:
    return (
        slides.filter(_window(start, end, False))
        .groupBy(F.col("printed_by").alias("tech"), "block_id")
        .agg(F.max("printed_at").alias("cut_at"))
    )


def block_cut_slots(slides: DataFrame, start, end) -> DataFrame:
    """Technician and block per day of month, year and nearest quarter hour (month not in the key)."""
    return (
        slides.filter(_window(start, end, False))
        .groupBy(
            F.col("printed_by").alias("tech"),
            "block_id",
            F.dayofmonth("printed_at").alias("day"),
            F.year("printed_at").alias("year"),
            quarter_hour_slot(F.col("printed_at")).alias("slot_seconds"),
        )
        .agg(F.max("printed_at").alias("cut_at"))
    )


def slot_label(ts: Column) -> Column:
    """'M.d.yyyy HH:mm:ss' of the print date and its rounded slot, e.g. '2.9.2026 24:00:00'."""
    slot = quarter_hour_slot(ts)
    return F.format_string(
        "%d.%d.%d %02d:%02d:%02d",
        F.month(ts), F.dayofmonth(ts), F.year(ts),
        (slot / 3600).cast("int"), ((slot % 3600) / 60).cast("int"), slot % 60,
    )


def cuts_per_quarter_hour(slides: DataFrame, start, end) -> DataFrame:
    """Slides printed per technician and quarter-hour slot, ordered by the slot's latest print."""
    return (
        slides.filter(_window(start, end, False))
        .groupBy(F.col("printed_by").alias("tech"), slot_label(F.col("printed_at")).alias("slot_label"))
        .agg(F.count(F.lit(1)).alias("cut_count"), F.max("printed_at").alias("_last"))
        .orderBy("_last", "tech", "slot_label")
        .drop("_last")
    )


def status_funnel(blocks: DataFrame, actions: DataFrame, slides: DataFrame, fillings: DataFrame,
                  as_of: dt.datetime, distributed_since: dt.datetime, prefix: str = "B") -> DataFrame:
    """Four home-screen counts at ``as_of``: engraved not embedded, embeds, prints, distributed.

    Each stage is one global aggregate over its own table; the union always has four
    rows and an empty stage counts 0.
    """
    day_back = as_of - dt.timedelta(hours=24)
    pre = (
        blocks.filter(
            F.col("status").isNull()
            & (F.col("times_engraved") > 0)
            & (F.col("engraved_at") > ts_lit(day_back))
            & ~F.col("part_description").startswith(prefix)
        )
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit("pre Embedded").alias("stage"), "count")
    )
    recent = actions.filter(F.col("action_at") > ts_lit(day_back))
    acts = [
        recent.filter(F.col("action") == name)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit(name).alias("stage"), "count")
        for name in ("Embedded", "SlidesPrintedOffBlock")
    ]
    ready = fillings.filter(F.col("ready_at") > ts_lit(distributed_since)).select("distribution_id")
    distributed = (
        slides.select("distribution_id", "block_id")
        .join(ready, "distribution_id", "left_semi")
        .agg(F.countDistinct("block_id").alias("count"))
        .select(F.lit("distributed").alias("stage"), "count")
    )
    return pre.unionByName(acts[0]).unionByName(acts[1]).unionByName(distributed)
