"""Technician throughput and the home-screen status funnel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from labflow.functions.calendar import RunHours, run1_start
from labflow.functions.timefmt import DEFAULT_AS_OF, to_datetime
from labflow.operators import productivity as prod
from labflow.sources.tables import LabTables

# Default reporting week: the Monday-to-Monday week before the tracking snapshot.
WEEK_START = "2026-02-09 00:00:00"
WEEK_END = "2026-02-16 00:00:00"


def blocks_by_tech(spark: SparkSession, data_dir: str, start=WEEK_START, end=WEEK_END,
                   inclusive_end: bool = False) -> DataFrame:
    """Distinct blocks cut (printed) by each technician in the window."""
    return prod.blocks_by_tech(LabTables(spark, data_dir).tracked_slides, start, end, inclusive_end)


def slides_by_tech(spark: SparkSession, data_dir: str, start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Slides printed by each technician, both window ends included."""
    return prod.slides_by_tech(LabTables(spark, data_dir).tracked_slides, start, end)


def block_cut_times(spark: SparkSession, data_dir: str, start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Distinct technician and block pairs with the latest print time."""
    return prod.block_cut_times(LabTables(spark, data_dir).tracked_slides, start, end)


def block_cut_slots(spark: SparkSession, data_dir: str, start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Technician and block pairs per day, year and nearest quarter hour."""
    return prod.block_cut_slots(LabTables(spark, data_dir).tracked_slides, start, end)


def cuts_per_quarter_hour(spark: SparkSession, data_dir: str, start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Slides printed per technician in each labelled quarter-hour slot."""
    return prod.cuts_per_quarter_hour(LabTables(spark, data_dir).tracked_slides, start, end)


def status_funnel(spark: SparkSession, data_dir: str, as_of: str | dt.datetime = DEFAULT_AS_OF,
                  prefix: str = "B") -> DataFrame:
    """Engraved-not-embedded, embeds, prints and distributed blocks at ``as_of``."""
    t = LabTables(spark, data_dir)
    moment = to_datetime(as_of)
    since = run1_start(moment, RunHours.from_codes(t.lab_codes), "inline")
    return prod.status_funnel(t.tracked_blocks, t.action_log, t.tracked_slides, t.tray_fillings, moment, since,
                              prefix)


_PRINTED_WEEK = ("printed_at >= TIMESTAMP '2026-02-09 00:00:00' "
                 "AND printed_at < TIMESTAMP '2026-02-16 00:00:00'")

BLOCKS_BY_TECH_SQL = f"""
SELECT coalesce(printed_by, 'Unknown') AS tech, count(DISTINCT block_id) AS block_count
FROM tracked_slides WHERE {_PRINTED_WEEK} GROUP BY 1
"""

SLIDES_BY_TECH_SQL = """
SELECT printed_by AS tech, count(*) AS slide_count FROM tracked_slides
WHERE printed_at BETWEEN TIMESTAMP '2026-02-09 00:00:00' AND TIMESTAMP '2026-02-16 00:00:00'
GROUP BY 1
"""

BLOCK_CUT_TIMES_SQL = f"""
SELECT printed_by AS tech, block_id, max(printed_at) AS cut_at FROM tracked_slides
WHERE {_PRINTED_WEEK} GROUP BY 1, 2
"""

BLOCK_CUT_SLOTS_SQL = f"""
SELECT printed_by AS tech, block_id, CAST(day(printed_at) AS INTEGER) AS day,
       CAST(year(printed_at) AS INTEGER) AS year,
       CAST(floor((hour(printed_at) * 3600 + minute(printed_at) * 60 + second(printed_at) + 450) / 900) * 900
            AS INTEGER) AS slot_seconds,
       max(printed_at) AS cut_at
FROM tracked_slides WHERE {_PRINTED_WEEK} GROUP BY 1, 2, 3, 4, 5
"""

CUTS_PER_QUARTER_HOUR_SQL = f"""
WITH s AS (
  SELECT printed_by, printed_at,
         CAST(floor((hour(printed_at) * 3600 + minute(printed_at) * 60 + second(printed_at) + 450) / 900) * 900
              AS INTEGER) AS slot
  FROM tracked_slides WHERE {_PRINTED_WEEK}
)
SELECT printed_by AS tech,
       month(printed_at) || '.' || day(printed_at) || '.' || year(printed_at) || ' ' ||
       lpad(CAST(slot // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((slot % 3600) // 60 AS VARCHAR), 2, '0')
       || ':' || lpad(CAST(slot % 60 AS VARCHAR), 2, '0') AS slot_label,
       count(*) AS cut_count
FROM s GROUP BY 1, 2 ORDER BY max(printed_at) NULLS FIRST, 1 NULLS FIRST, 2 NULLS FIRST
"""

STATUS_FUNNEL_SQL = """
WITH hp AS (SELECT coalesce(max(num_value), 18) AS h FROM lab_codes
            WHERE code_set = 'courier_run' AND code = 'PreviousDay')
SELECT 'pre Embedded' AS stage, count(*) AS count FROM tracked_blocks
WHERE status IS NULL AND times_engraved > 0 AND engraved_at > TIMESTAMP '2026-02-15 19:00:00'
  AND part_description NOT LIKE 'B%'
UNION ALL
SELECT 'Embedded', count(*) FROM action_log
WHERE action = 'Embedded' AND action_at > TIMESTAMP '2026-02-15 19:00:00'
UNION ALL
SELECT 'SlidesPrintedOffBlock', count(*) FROM action_log
WHERE action = 'SlidesPrintedOffBlock' AND action_at > TIMESTAMP '2026-02-15 19:00:00'
UNION ALL
SELECT 'distributed', count(DISTINCT s.block_id)
FROM tracked_slides s JOIN tray_fillings f ON s.distribution_id = f.distribution_id, hp
WHERE f.ready_at > DATE '2026-02-15'::TIMESTAMP + to_hours(hp.h)
"""
