"""Bench-screen look-ups and case inquiry over the tracking tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labflow.operators import inquiry
from labflow.sources.tables import LabTables


def slide_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slide of the blocks scanned at cutting benches, with a short order date."""
    t = LabTables(spark, data_dir)
    return inquiry.slide_worklist(t.tracked_slides, inquiry.scanned_blocks(t.scan_log, ["-CUT-"]))


def enriched_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cutting worklist with cassette colour, initials and department."""
    t = LabTables(spark, data_dir)
    keys = inquiry.scanned_blocks(t.scan_log, ["-CUT-"])
    return inquiry.enriched_worklist(t.tracked_slides, keys, t.tracked_blocks, t.lab_codes, t.lab_staff)


def block_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked blocks scanned at embedding and cutting benches."""
    t = LabTables(spark, data_dir)
    return inquiry.block_details(t.tracked_blocks, inquiry.scanned_blocks(t.scan_log, ["-CUT-", "-EMB-"]))


def case_search(spark: SparkSession, data_dir: str, pattern: str = "MPS26-%") -> DataFrame:
    """Slide history of cases matching ``pattern``, newest print first."""
    t = LabTables(spark, data_dir)
    return inquiry.case_search(t.tracked_slides, t.tray_fillings, t.tracked_blocks, pattern)


def case_history(spark: SparkSession, data_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Slide history for the given cases (default: every case with slides)."""
    t = LabTables(spark, data_dir)
    if keys is None:
        key_df = t.tracked_slides.select("accession_id").filter("accession_id IS NOT NULL")
    else:
        key_df = spark.createDataFrame([(k,) for k in keys], "accession_id string")
    return inquiry.case_history(t.tracked_slides, t.tray_fillings, t.tracked_blocks, key_df)


def block_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Part B of C, block 2 of 5' for every tracked block."""
    return inquiry.block_positions(LabTables(spark, data_dir).tracked_blocks)


def compose_block_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cassette barcode of every LIS block."""
    return inquiry.compose_block_keys(LabTables(spark, data_dir).lis_blocks)


def engraver_routing(spark: SparkSession, data_dir: str, engraver: str | None = None,
                     side: bool | None = None) -> DataFrame:
    """Workstation-to-engraver routes with optional overrides."""
    return inquiry.engraver_routing(LabTables(spark, data_dir).lab_codes, engraver, side)


_CUT_KEYS = """
SELECT DISTINCT upper(regexp_replace(barcode, '^\\s+|\\s+$', '', 'g')) AS block_id FROM scan_log
WHERE station LIKE '%-CUT-%' AND upper(regexp_replace(barcode, '^\\s+|\\s+$', '', 'g')) LIKE 'HBLK%'
"""

SLIDE_WORKLIST_SQL = f"""
SELECT slide_id, block_id, accession_id, part_label, block_label, stain_inst, slide_inst, stain_label,
       strftime(ordered_at, '%-m/%-d/%y') AS ordered_date, status, to_print, times_printed
FROM tracked_slides WHERE block_id IN ({_CUT_KEYS})
"""

ENRICHED_WORKLIST_SQL = f"""
SELECT s.slide_id, s.block_id, s.stain_label, strftime(s.ordered_at, '%-m/%-d/%y') AS ordered_date, s.status,
  (SELECT min(name) FROM lab_codes WHERE code_set = 'hopper' AND num_value = b.hopper_id) AS colour,
  (SELECT min(initials) FROM lab_staff WHERE person_id = s.ordered_by) AS initials,
  (SELECT min(name) FROM lab_codes WHERE code_set = 'department' AND code = s.department_id) AS department
FROM tracked_slides s JOIN tracked_blocks b ON b.block_id = s.block_id
WHERE s.block_id IN ({_CUT_KEYS})
"""

BLOCK_DETAILS_SQL = """
SELECT block_id, accession_id, part_label, block_label, block_inst, status, times_engraved, slides_printed
FROM tracked_blocks WHERE block_id IN (
  SELECT upper(regexp_replace(barcode, '^\\s+|\\s+$', '', 'g')) FROM scan_log
  WHERE (station LIKE '%-CUT-%' OR station LIKE '%-EMB-%')
    AND upper(regexp_replace(barcode, '^\\s+|\\s+$', '', 'g')) LIKE 'HBLK%')
"""

_HISTORY = """
SELECT s.slide_id, s.accession_id, s.block_id, s.stain_label, s.printed_at, s.printed_by, f.tray, f.location_id,
       f.status, b.status AS block_status
FROM tracked_slides s LEFT JOIN tray_fillings f ON f.distribution_id = s.distribution_id
LEFT JOIN tracked_blocks b ON b.block_id = s.block_id
"""

CASE_SEARCH_SQL = _HISTORY + """
WHERE s.accession_id ILIKE 'MPS26-%' ORDER BY s.printed_at DESC NULLS LAST, s.slide_id
"""

CASE_HISTORY_SQL = _HISTORY + """
WHERE upper(trim(s.accession_id)) IN (SELECT upper(trim(accession_id)) FROM tracked_slides)
"""

BLOCK_POSITIONS_SQL = """
WITH n AS (
  SELECT *, coalesce(abs(TRY_CAST(nullif(regexp_extract(block_label, '^\\s*([+-]?[0-9]+)', 1), '')
                                  AS DECIMAL(38,0))), 0) AS num
  FROM tracked_blocks),
lp AS (SELECT accession_id, max(part_label) AS last_part FROM tracked_blocks GROUP BY 1),
lb AS (SELECT accession_id, part_label, arg_max(block_label, (num, block_label)) AS last_block
       FROM n WHERE block_label IS NOT NULL GROUP BY 1, 2)
SELECT b.block_id, b.part_label, lp.last_part, b.block_label, lb.last_block
FROM tracked_blocks b
LEFT JOIN lp ON lp.accession_id IS NOT DISTINCT FROM b.accession_id
LEFT JOIN lb ON lb.accession_id IS NOT DISTINCT FROM b.accession_id
  AND lb.part_label IS NOT DISTINCT FROM b.part_label
"""

COMPOSE_BLOCK_KEYS_SQL = """
SELECT specimen_id, part_inst, block_inst,
  CASE WHEN accession_id IS NULL OR part_label IS NULL OR block_label IS NULL THEN NULL
       ELSE 'HBLK' || accession_id || '_' || part_label || '_' || block_label END AS block_id
FROM lis_blocks
"""

ENGRAVER_ROUTING_SQL = """
SELECT DISTINCT code AS workstation, name AS engraver, flag AS right_side
FROM lab_codes WHERE code_set = 'engraver_route'
"""
