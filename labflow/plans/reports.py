"""Courier and location reports over the tracking tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.functions.calendar import RunHours, run1_start
from labflow.functions.timefmt import DEFAULT_AS_OF
from labflow.operators import distribution as dist
from labflow.session import run_dir
from labflow.sinks import write_json_report
from labflow.sources.tables import LabTables

# Workday cutoff before the default moment (Friday 18:00 before Monday 2026-02-16).
DEFAULT_SINCE = "2026-02-13 18:00:00"


def _tables(spark: SparkSession, data_dir: str) -> LabTables:
    return LabTables(spark, data_dir)


def run_matrix(spark: SparkSession, data_dir: str, as_of: str | dt.datetime = DEFAULT_AS_OF,
               policy: str = "workday", out_dir: str | None = None) -> DataFrame:
    """Distinct blocks per location on each of today's four runs and in total, published as JSON for the dashboard."""
    rows = _run_matrix(spark, data_dir, as_of, policy)
    write_json_report(spark, rows, out_dir or f"{run_dir(spark, 'report')}/run_matrix")
    return rows


def _run_matrix(spark: SparkSession, data_dir: str, as_of: str | dt.datetime = DEFAULT_AS_OF,
                policy: str = "workday") -> DataFrame:
    t = _tables(spark, data_dir)
    hours = RunHours.from_codes(t.lab_codes)
    return dist.run_matrix(t.tracked_slides, t.tray_fillings, t.courier_locations, hours, as_of, policy)


def run_series(spark: SparkSession, data_dir: str, as_of: str | dt.datetime = DEFAULT_AS_OF,
               include_total: bool = False) -> DataFrame:
    """The run matrix reshaped to one (run, location) series row per cell."""
    return dist.run_series(_run_matrix(spark, data_dir, as_of), include_total)


def location_run_summary(spark: SparkSession, data_dir: str,
                         as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cases, blocks and slides per location and run, zeros for empty cells."""
    t = _tables(spark, data_dir)
    hours = RunHours.from_codes(t.lab_codes)
    return dist.location_run_summary(t.tracked_slides, t.tray_fillings, t.courier_locations, hours, as_of)


def location_board(spark: SparkSession, data_dir: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The live board of blocks per known location since the previous day's cutoff."""
    t = _tables(spark, data_dir)
    hours = RunHours.from_codes(t.lab_codes)
    return dist.location_board(t.tracked_slides, t.tray_fillings, t.courier_locations, hours, as_of)


def distributed_slides(spark: SparkSession, data_dir: str, since: str | dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Slides handed off strictly after ``since`` with location, tray and ready time."""
    t = _tables(spark, data_dir)
    return dist.distributed_slides(t.tracked_slides, t.tray_fillings, since)


def blocks_by_location(spark: SparkSession, data_dir: str, since: str | dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Distinct blocks per location (unknown ones included) handed off after ``since``."""
    return dist.blocks_by_location(distributed_slides(spark, data_dir, since))


def distributed_blocks(spark: SparkSession, data_dir: str, since: str | dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Distinct (block, location, ready time) hand-offs after ``since``."""
    return dist.distributed_blocks(distributed_slides(spark, data_dir, since))


def distributed_block_total(spark: SparkSession, data_dir: str,
                            since: str | dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Number of distinct blocks handed off after ``since``."""
    return dist.distributed_block_total(distributed_slides(spark, data_dir, since))


def run_calendar(spark: SparkSession, data_dir: str, policy: str = "workday") -> DataFrame:
    """Run intervals for every date on which a tray filling became ready."""
    t = _tables(spark, data_dir)
    return dist.run_calendar(t.tray_fillings, RunHours.from_codes(t.lab_codes), policy)


def assign_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (hand-off, run interval) pair whose interval contains the ready time."""
    t = _tables(spark, data_dir)
    return dist.assign_runs(t.tray_fillings, RunHours.from_codes(t.lab_codes))


def blocks_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct blocks per report date, run and location."""
    t = _tables(spark, data_dir)
    return dist.blocks_by_run(t.tracked_slides, dist.assign_runs(t.tray_fillings, RunHours.from_codes(t.lab_codes)))


def location_slide_details(spark: SparkSession, data_dir: str, as_of: str | dt.datetime = DEFAULT_AS_OF,
                           start: str | dt.datetime | None = None,
                           end: str | dt.datetime | None = None) -> DataFrame:
    """Slides sent to each location in ``[start, end)``, newest first."""
    t = _tables(spark, data_dir)
    if start is None:
        start = run1_start(as_of, RunHours.from_codes(t.lab_codes), "inline")
    return dist.location_slide_details(t.tracked_slides, t.tray_fillings, start, end or as_of)


def resolve_locations(spark: SparkSession, data_dir: str, hashes: list[str] | None = None) -> DataFrame:
    """Location id for each link hash; defaults to every known hash plus an unknown one."""
    t = _tables(spark, data_dir)
    if hashes is None:
        given = t.courier_locations.select("url_hash").unionByName(
            spark.range(1).select(F.lit("unknown").alias("url_hash"))
        )
    else:
        given = spark.createDataFrame([(h,) for h in hashes], "url_hash string")
    return dist.resolve_locations(given, t.courier_locations)


# DuckDB statements of the same reports, written independently of the Spark plans.
# Views: one per table name. Defaults: as_of 2026-02-16 19:00:00, since 2026-02-13 18:00:00.

_HOURS_SQL = """
hours AS (
  SELECT coalesce(max(CASE WHEN code = 'PreviousDay' THEN num_value END), 18) AS hp,
         coalesce(max(CASE WHEN code = 'Run1' THEN num_value END), 8) AS h1,
         coalesce(max(CASE WHEN code = 'Run2' THEN num_value END), 10) AS h2,
         coalesce(max(CASE WHEN code = 'Run3' THEN num_value END), 13) AS h3,
         coalesce(max(CASE WHEN code = 'Run4' THEN num_value END), 18) AS h4
  FROM lab_codes WHERE code_set = 'courier_run'
)"""

RUN_MATRIX_SQL = f"""
WITH {_HOURS_SQL},
day AS (SELECT DATE '2026-02-16' AS d),
cal AS (
  SELECT (d - CASE isodow(d) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END)::TIMESTAMP + to_hours(hp) AS s1,
         d::TIMESTAMP + to_hours(h1) AS e1, d::TIMESTAMP + to_hours(h2) AS e2,
         d::TIMESTAMP + to_hours(h3) AS e3, d::TIMESTAMP + to_hours(h4) AS e4
  FROM day, hours
),
x AS (
  SELECT f.location_id, s.block_id, f.ready_at
  FROM tracked_slides s JOIN tray_fillings f ON s.distribution_id = f.distribution_id
)
SELECT l.location_id, l.abbreviation, l.sort_value,
  nullif((SELECT count(DISTINCT block_id) FROM x, cal WHERE x.location_id = l.location_id
          AND ready_at >= s1 AND ready_at < e1), 0) AS run1,
  nullif((SELECT count(DISTINCT block_id) FROM x, cal WHERE x.location_id = l.location_id
          AND ready_at >= e1 AND ready_at < e2), 0) AS run2,
  nullif((SELECT count(DISTINCT block_id) FROM x, cal WHERE x.location_id = l.location_id
          AND ready_at >= e2 AND ready_at < e3), 0) AS run3,
  nullif((SELECT count(DISTINCT block_id) FROM x, cal WHERE x.location_id = l.location_id
          AND ready_at >= e3 AND ready_at < e4), 0) AS run4,
  nullif((SELECT count(DISTINCT block_id) FROM x, cal WHERE x.location_id = l.location_id
          AND ready_at > s1), 0) AS total
FROM courier_locations l
ORDER BY l.sort_value, l.location_id
"""

DISTRIBUTED_SLIDES_SQL = """
SELECT s.slide_id, s.block_id, s.accession_id, s.distribution_id, f.location_id, f.tray, f.ready_at
FROM tracked_slides s JOIN tray_fillings f ON s.distribution_id = f.distribution_id
WHERE f.ready_at > TIMESTAMP '2026-02-13 18:00:00'
"""

BLOCKS_BY_LOCATION_SQL = f"""
SELECT location_id, count(DISTINCT block_id) AS block_count
FROM ({DISTRIBUTED_SLIDES_SQL}) GROUP BY location_id
"""

DISTRIBUTED_BLOCKS_SQL = f"""
SELECT DISTINCT block_id, location_id, ready_at FROM ({DISTRIBUTED_SLIDES_SQL})
"""

DISTRIBUTED_BLOCK_TOTAL_SQL = f"""
SELECT count(DISTINCT block_id) AS block_count FROM ({DISTRIBUTED_SLIDES_SQL})
"""

LOCATION_BOARD_SQL = f"""
WITH {_HOURS_SQL},
since AS (
  SELECT (DATE '2026-02-16' - CASE isodow(DATE '2026-02-16') WHEN 7 THEN 2 ELSE 1 END)::TIMESTAMP
         + to_hours(hp) AS t FROM hours
)
SELECT regexp_replace(l.location_id, '^LOCN', '') AS location, count(DISTINCT s.block_id) AS block_count,
       l.sort_value
FROM tracked_slides s
JOIN tray_fillings f ON s.distribution_id = f.distribution_id
JOIN courier_locations l ON l.location_id = f.location_id
WHERE f.ready_at > (SELECT t FROM since)
GROUP BY l.location_id, l.sort_value
ORDER BY l.sort_value, l.location_id
"""

RUN_CALENDAR_SQL = f"""
WITH {_HOURS_SQL},
days AS (SELECT DISTINCT CAST(ready_at AS DATE) AS d FROM tray_fillings WHERE ready_at IS NOT NULL),
p AS (SELECT d, d - CASE isodow(d) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS prev FROM days)
SELECT d AS report_date, 1 AS run, prev::TIMESTAMP + to_hours(hp) AS start_at,
       d::TIMESTAMP + to_hours(h1) AS end_at FROM p, hours
UNION ALL SELECT d, 2, d::TIMESTAMP + to_hours(h1), d::TIMESTAMP + to_hours(h2) FROM p, hours
UNION ALL SELECT d, 3, d::TIMESTAMP + to_hours(h2), d::TIMESTAMP + to_hours(h3) FROM p, hours
UNION ALL SELECT d, 4, d::TIMESTAMP + to_hours(h3), d::TIMESTAMP + to_hours(h4) FROM p, hours
"""

ASSIGN_RUNS_SQL = f"""
WITH {_HOURS_SQL},
bounds AS (SELECT min(CAST(ready_at AS DATE)) AS lo, max(CAST(ready_at AS DATE)) + 3 AS hi
           FROM tray_fillings WHERE ready_at IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds),
p AS (SELECT d, d - CASE isodow(d) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS prev FROM days),
cal AS (
  SELECT d, 1 AS run, prev::TIMESTAMP + to_hours(hp) AS s, d::TIMESTAMP + to_hours(h1) AS e FROM p, hours
  UNION ALL SELECT d, 2, d::TIMESTAMP + to_hours(h1), d::TIMESTAMP + to_hours(h2) FROM p, hours
  UNION ALL SELECT d, 3, d::TIMESTAMP + to_hours(h2), d::TIMESTAMP + to_hours(h3) FROM p, hours
  UNION ALL SELECT d, 4, d::TIMESTAMP + to_hours(h3), d::TIMESTAMP + to_hours(h4) FROM p, hours
)
SELECT f.distribution_id, f.location_id, f.ready_at, c.d AS report_date, c.run
FROM tray_fillings f JOIN cal c ON f.ready_at >= c.s AND f.ready_at < c.e
"""

BLOCKS_BY_RUN_SQL = f"""
SELECT a.report_date, a.run, a.location_id, count(DISTINCT s.block_id) AS block_count
FROM ({ASSIGN_RUNS_SQL}) a JOIN tracked_slides s ON s.distribution_id = a.distribution_id
GROUP BY 1, 2, 3
"""

LOCATION_RUN_SUMMARY_SQL = f"""
WITH {_HOURS_SQL},
day AS (SELECT DATE '2026-02-16' AS d),
iv AS (
  SELECT 'First' AS run, (d - CASE isodow(d) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END)::TIMESTAMP + to_hours(hp) AS s,
         d::TIMESTAMP + to_hours(h1) AS e FROM day, hours
  UNION ALL SELECT 'Second', d::TIMESTAMP + to_hours(h1), d::TIMESTAMP + to_hours(h2) FROM day, hours
  UNION ALL SELECT 'Third', d::TIMESTAMP + to_hours(h2), d::TIMESTAMP + to_hours(h3) FROM day, hours
  UNION ALL SELECT 'Fourth', d::TIMESTAMP + to_hours(h3), d::TIMESTAMP + to_hours(h4) FROM day, hours
  UNION ALL SELECT 'Total', (d - CASE isodow(d) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END)::TIMESTAMP + to_hours(hp),
         TIMESTAMP '2026-02-16 19:00:00' FROM day, hours
),
x AS (
  SELECT f.location_id, s.block_id, s.accession_id, f.ready_at
  FROM tracked_slides s JOIN tray_fillings f ON s.distribution_id = f.distribution_id
)
SELECT l.location_id, iv.run,
  (SELECT count(DISTINCT accession_id) FROM x WHERE x.location_id = l.location_id
     AND ready_at >= iv.s AND ready_at < iv.e) AS case_count,
  (SELECT count(DISTINCT block_id) FROM x WHERE x.location_id = l.location_id
     AND ready_at >= iv.s AND ready_at < iv.e) AS block_count,
  (SELECT count(*) FROM x WHERE x.location_id = l.location_id
     AND ready_at >= iv.s AND ready_at < iv.e) AS slide_count
FROM courier_locations l, iv
"""

RUN_SERIES_SQL = f"""
WITH m AS ({RUN_MATRIX_SQL})
SELECT 'run1' AS run, location_id, run1 AS block_count FROM m
UNION ALL SELECT 'run2', location_id, run2 FROM m
UNION ALL SELECT 'run3', location_id, run3 FROM m
UNION ALL SELECT 'run4', location_id, run4 FROM m
"""

LOCATION_SLIDE_DETAILS_SQL = f"""
WITH {_HOURS_SQL},
w AS (SELECT (DATE '2026-02-16' - CASE isodow(DATE '2026-02-16') WHEN 7 THEN 2 ELSE 1 END)::TIMESTAMP
             + to_hours(hp) AS s, TIMESTAMP '2026-02-16 19:00:00' AS e FROM hours)
SELECT f.location_id, f.ready_at, s.slide_id, s.stain_label, f.tray
FROM tracked_slides s JOIN tray_fillings f ON s.distribution_id = f.distribution_id, w
WHERE f.ready_at >= w.s AND f.ready_at < w.e
ORDER BY f.location_id, f.ready_at DESC, s.slide_id
"""

RESOLVE_LOCATIONS_SQL = """
WITH given AS (SELECT DISTINCT url_hash FROM (SELECT url_hash FROM courier_locations UNION ALL SELECT 'unknown'))
SELECT g.url_hash,
  (SELECT min(l.location_id) FROM courier_locations l
   WHERE lower(trim(l.url_hash)) = lower(trim(g.url_hash))) AS location_id
FROM given g
"""


REPORTS = {
    "run_matrix": _run_matrix,
    "location_board": location_board,
    "location_run_summary": location_run_summary,
    "blocks_by_location": blocks_by_location,
}


def export_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  report: str = "run_matrix") -> DataFrame:
    """Write a report's rows as JSON lines for the dashboard and return them as read back.

    NULL cells are written as ``null`` and timestamps as ``yyyy-MM-dd HH:mm:ss``;
    reading the folder back with the report's schema gives the same rows.
    """
    rows = REPORTS[report](spark, data_dir)
    target = out_dir or f"{run_dir(spark, 'report')}/{report}"
    return write_json_report(spark, rows, target)
