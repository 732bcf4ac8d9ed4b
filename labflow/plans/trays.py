"""Tray contents and case completeness over the tracking tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labflow.operators import trays
from labflow.sources.tables import LabTables


def current_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tray's current filling: the highest distribution id."""
    return trays.current_distributions(LabTables(spark, data_dir).tray_fillings)


def tray_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slides and distinct blocks per tray filling, zero when empty."""
    t = LabTables(spark, data_dir)
    return trays.tray_counts(t.tracked_slides, t.tray_fillings)


def slides_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slides per case, cancelled ones included."""
    return trays.slides_per_case(LabTables(spark, data_dir).tracked_slides)


def tray_case_completeness(spark: SparkSession, data_dir: str, split_by_order_size: bool = False) -> DataFrame:
    """For each filling and case in it: slides in the tray, in the case, and missing."""
    return trays.tray_case_completeness(LabTables(spark, data_dir).tracked_slides, split_by_order_size)


def tray_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slides of each tray's current filling with case completeness, by tray and slide."""
    t = LabTables(spark, data_dir)
    return trays.tray_manifest(t.tracked_slides, t.tray_fillings)


CURRENT_DISTRIBUTIONS_SQL = """
SELECT tray, distribution_id, status, location_id, ready_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tray ORDER BY distribution_id DESC) AS rn
  FROM tray_fillings WHERE tray IS NOT NULL) WHERE rn = 1
"""

TRAY_COUNTS_SQL = """
SELECT f.distribution_id,
  (SELECT count(*) FROM tracked_slides s WHERE s.distribution_id = f.distribution_id) AS slide_count,
  (SELECT count(DISTINCT block_id) FROM tracked_slides s WHERE s.distribution_id = f.distribution_id) AS block_count
FROM (SELECT DISTINCT distribution_id FROM tray_fillings) f
"""

SLIDES_PER_CASE_SQL = "SELECT accession_id, count(*) AS slide_count FROM tracked_slides GROUP BY 1"

TRAY_CASE_COMPLETENESS_SQL = """
WITH t AS (SELECT distribution_id, accession_id, count(*) AS in_tray FROM tracked_slides
           WHERE distribution_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT accession_id, count(*) AS total FROM tracked_slides GROUP BY 1)
SELECT t.distribution_id, t.accession_id, t.in_tray, c.total, c.total - t.in_tray AS missing
FROM t JOIN c ON t.accession_id IS NOT DISTINCT FROM c.accession_id
"""

TRAY_MANIFEST_SQL = f"""
WITH cur AS ({CURRENT_DISTRIBUTIONS_SQL}),
comp AS ({TRAY_CASE_COMPLETENESS_SQL})
SELECT cur.tray, s.distribution_id, s.slide_id, s.accession_id, comp.in_tray, comp.total, comp.missing
FROM tracked_slides s JOIN cur ON s.distribution_id = cur.distribution_id
LEFT JOIN comp ON comp.distribution_id = s.distribution_id
  AND comp.accession_id IS NOT DISTINCT FROM s.accession_id
ORDER BY cur.tray, s.slide_id
"""
