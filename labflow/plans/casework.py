"""Follow-up lists for cases: progress, prior cases, trays to correct and differences from the LIS."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.functions.barcodes import block_barcode
from labflow.operators.matching import lis_patient
from labflow.operators.tray_events import READY
from labflow.sources.tables import LabTables

NOT_CANCELED = "status IS DISTINCT FROM 'Canceled'"


def case_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case: blocks still to cut, slides to print, waiting and handed off, and when all was handed off."""
    t = LabTables(spark, data_dir)
    blocks = t.tracked_blocks.filter("accession_id IS NOT NULL").groupBy("accession_id").agg(
        F.count("*").alias("block_count"), F.count_if(F.expr("status IS DISTINCT FROM 'Cut'")).alias("uncut_count"))
    sent = t.tray_fillings.filter((F.col("status") == READY) & F.col("ready_at").isNotNull()).select(
        "distribution_id", "location_id", "ready_at")
    counted = F.expr(NOT_CANCELED)
    handed_off = F.col("ready_at").isNotNull()
    printed = F.coalesce("printed", F.lit(False))
    slides = (
        t.tracked_slides.filter("accession_id IS NOT NULL")
        # Cancelled slides only keep their case on the list.
        .select("accession_id", "printed", counted.alias("_counted"),
                F.when(counted, F.col("distribution_id")).alias("distribution_id"))
        .join(sent, "distribution_id", "left").groupBy("accession_id").agg(
            F.count_if("_counted").alias("slide_count"),
            F.count_if(F.col("_counted") & ~handed_off & ~printed).alias("unprinted"),
            F.count_if(F.col("_counted") & ~handed_off & printed).alias("waiting"),
            F.count_if(handed_off).alias("handed_off"),
            F.array_sort(F.collect_set("location_id")).alias("locations"), F.max("ready_at").alias("_last"))
    )
    counts = ["block_count", "uncut_count", "slide_count", "unprinted", "waiting", "handed_off"]
    done = (F.col("slide_count") > 0) & (F.col("handed_off") == F.col("slide_count")) & (F.col("uncut_count") == 0)
    return (
        blocks.join(slides, "accession_id", "full_outer").fillna(0, counts)
        .select("accession_id", *counts, F.coalesce("locations", F.array().cast("array<string>")).alias("locations"),
                F.when(done, F.col("_last")).alias("completed_at"))
    )


def prior_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every case with each earlier case of the same patient id and the slides made of it."""
    t = LabTables(spark, data_dir)
    cases = (
        t.lis_blocks.filter(F.col("patient_id").isNotNull() & F.col("received_at").isNotNull())
        .groupBy("patient_id", "accession_id").agg(F.min("received_at").alias("received_at"))
    )
    slides = t.tracked_slides.filter(NOT_CANCELED).groupBy(F.col("accession_id").alias("prior_accession_id")).agg(
        F.count("*").alias("slide_count"))
    earlier = cases.select("patient_id", F.col("accession_id").alias("prior_accession_id"),
                           F.col("received_at").alias("prior_received_at")).join(slides, "prior_accession_id", "left")
    return (
        cases.join(earlier, "patient_id").filter(F.col("prior_received_at") < F.col("received_at"))
        .select("patient_id", "accession_id", "prior_accession_id", "received_at", "prior_received_at",
                F.coalesce("slide_count", F.lit(0)).alias("slide_count"))
    )


def _findings(checks: dict[str, Column]) -> Column:
    """One row per check that holds, named for it."""
    return F.explode(F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in checks.items()])))


def tray_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slides in trays that are cancelled, unprinted, left in an open tray, or sent to a wrong or unknown location."""
    t = LabTables(spark, data_dir)
    fillings = t.tray_fillings.select("distribution_id", "tray", "location_id", "ready_at",
                                      F.coalesce(F.col("status") == READY, F.lit(False)).alias("_ready"))
    known = t.courier_locations.select("location_id", F.lit(True).alias("_known"))
    expected = t.department_locations.select("department_id", F.col("location_id").alias("expected_location_id"))
    slides = t.tracked_slides.select("slide_id", "distribution_id", "department_id", "status", "printed")
    return (
        slides.join(fillings.join(known, "location_id", "left"), "distribution_id")
        .join(expected, "department_id", "left")
        .withColumn("finding", _findings({
            "cancelled": F.col("status") == "Canceled",
            "not printed": ~F.coalesce("printed", F.lit(False)),
            "left open": ~F.col("_ready"),
            "unknown location": F.col("_ready") & F.col("_known").isNull(),
            "wrong location": F.col("_ready") & F.col("_known") & (F.col("location_id") != F.col("expected_location_id")),
        }))
        .select("slide_id", "finding", "distribution_id", "tray", "location_id", "expected_location_id", "ready_at")
    )


def lis_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks that only one side knows, and fields in which tracked blocks differ from the LIS.

    Of LIS blocks with the same barcode, the latest instance counts.
    """
    t = LabTables(spark, data_dir)
    fields = ["block_inst", "part_inst", "specimen_id", "patient"]

    def side(blocks: DataFrame, name: str) -> DataFrame:
        patient = F.upper(F.regexp_replace("patient", r"^\s+|\s+$", ""))
        return blocks.filter(F.col("block_id").isNotNull()).withColumn("patient", patient).groupBy("block_id").agg(
            F.max(F.struct(*fields)).alias(name))

    barcode = block_barcode(F.col("accession_id"), F.col("part_label"), F.col("block_label"))
    lis = t.lis_blocks.withColumn("block_id", barcode).withColumn("patient", lis_patient())
    both = side(t.tracked_blocks, "tracked").join(side(lis, "lis"), "block_id", "full_outer")
    missing = F.col("tracked").isNull() | F.col("lis").isNull()

    def finding(name: str | Column, tracked: Column, source: Column) -> Column:
        return F.struct(F.lit(name).alias("finding"), tracked.cast("string").alias("tracked_value"),
                        source.cast("string").alias("lis_value"))

    one_sided = F.when(F.col("lis").isNull(), "not in LIS").otherwise("not tracked")
    differing = [
        F.when(~missing & ~F.col("tracked")[f].eqNullSafe(F.col("lis")[f]),
               finding(f, F.col("tracked")[f], F.col("lis")[f])) for f in fields
    ]
    found = F.array_compact(F.array(F.when(missing, finding(one_sided, F.lit(None), F.lit(None))), *differing))
    return both.select("block_id", F.inline(found))


# DuckDB statements of the same lists, for cross-checking.

CASE_PROGRESS_SQL = """
WITH s AS (
  SELECT s.accession_id, s.printed, f.location_id, f.ready_at,
         coalesce(f.status = 'Ready For Courier' AND f.ready_at IS NOT NULL, false) AS sent
  FROM tracked_slides s LEFT JOIN tray_fillings f USING (distribution_id)
  WHERE s.status IS DISTINCT FROM 'Canceled'
), c AS (
  SELECT accession_id FROM tracked_blocks UNION SELECT accession_id FROM tracked_slides
), n AS (
  SELECT accession_id,
    (SELECT count(*) FROM tracked_blocks b WHERE b.accession_id = c.accession_id) AS block_count,
    (SELECT count(*) FROM tracked_blocks b WHERE b.accession_id = c.accession_id
       AND b.status IS DISTINCT FROM 'Cut') AS uncut_count,
    (SELECT count(*) FROM s WHERE s.accession_id = c.accession_id) AS slide_count,
    (SELECT count(*) FROM s WHERE s.accession_id = c.accession_id AND NOT sent
       AND printed IS DISTINCT FROM true) AS unprinted,
    (SELECT count(*) FROM s WHERE s.accession_id = c.accession_id AND NOT sent AND printed) AS waiting,
    (SELECT count(*) FROM s WHERE s.accession_id = c.accession_id AND sent) AS handed_off,
    coalesce((SELECT list(DISTINCT location_id ORDER BY location_id) FROM s WHERE s.accession_id = c.accession_id
       AND sent AND location_id IS NOT NULL), []) AS locations,
    (SELECT max(ready_at) FROM s WHERE s.accession_id = c.accession_id AND sent) AS latest
  FROM c WHERE accession_id IS NOT NULL
)
SELECT * EXCLUDE (latest),
       CASE WHEN slide_count > 0 AND handed_off = slide_count AND uncut_count = 0 THEN latest END AS completed_at
FROM n
"""

PRIOR_CASES_SQL = """
WITH c AS (
  SELECT patient_id, accession_id, min(received_at) AS received_at FROM lis_blocks
  WHERE patient_id IS NOT NULL GROUP BY ALL
)
SELECT c.patient_id, c.accession_id, p.accession_id AS prior_accession_id, c.received_at,
       p.received_at AS prior_received_at,
       (SELECT count(*) FROM tracked_slides s WHERE s.accession_id = p.accession_id
          AND s.status IS DISTINCT FROM 'Canceled') AS slide_count
FROM c JOIN c p ON p.patient_id = c.patient_id AND p.received_at < c.received_at
"""

TRAY_EXCEPTIONS_SQL = """
WITH s AS (
  SELECT s.slide_id, s.status, s.printed, f.status AS tray_status, f.distribution_id, f.tray, f.location_id,
         d.location_id AS expected_location_id, f.ready_at
  FROM tracked_slides s JOIN tray_fillings f USING (distribution_id) LEFT JOIN department_locations d USING (department_id)
), found AS (
  SELECT *, 'cancelled' AS finding FROM s WHERE status = 'Canceled'
  UNION ALL SELECT *, 'not printed' FROM s WHERE printed IS DISTINCT FROM true
  UNION ALL SELECT *, 'left open' FROM s WHERE tray_status IS DISTINCT FROM 'Ready For Courier'
  UNION ALL SELECT *, 'unknown location' FROM s WHERE tray_status = 'Ready For Courier'
    AND NOT EXISTS (SELECT 1 FROM courier_locations l WHERE l.location_id = s.location_id)
  UNION ALL SELECT *, 'wrong location' FROM s WHERE tray_status = 'Ready For Courier'
    AND location_id IN (SELECT location_id FROM courier_locations) AND location_id <> expected_location_id
)
SELECT slide_id, finding, distribution_id, tray, location_id, expected_location_id, ready_at FROM found
"""

LIS_RECONCILIATION_SQL = r"""
WITH l AS (
  SELECT 'HBLK' || accession_id || '_' || part_label || '_' || block_label AS block_id, specimen_id, part_inst,
         block_inst, CASE WHEN patient_id IS NOT NULL THEN coalesce(last_name, '') || ',' || coalesce(first_name, '')
                          || ' ' || coalesce(middle_name, '') END AS patient
  FROM lis_blocks
  QUALIFY row_number() OVER (PARTITION BY accession_id || '_' || part_label || '_' || block_label
                             ORDER BY block_inst DESC, part_inst DESC, specimen_id DESC) = 1
), j AS (
  SELECT coalesce(t.block_id, l.block_id) AS block_id, t.block_id IS NULL AS untracked, l.block_id IS NULL AS unknown,
         t.specimen_id AS t1, l.specimen_id AS l1, CAST(t.part_inst AS VARCHAR) AS t2, CAST(l.part_inst AS VARCHAR) AS l2,
         CAST(t.block_inst AS VARCHAR) AS t3, CAST(l.block_inst AS VARCHAR) AS l3,
         upper(regexp_replace(t.patient, '^\s+|\s+$', '', 'g')) AS t4,
         upper(regexp_replace(l.patient, '^\s+|\s+$', '', 'g')) AS l4
  FROM tracked_blocks t FULL JOIN l USING (block_id)
), both_sides AS (SELECT * FROM j WHERE NOT untracked AND NOT unknown)
SELECT block_id, 'not in LIS' AS finding, NULL AS tracked_value, NULL AS lis_value FROM j WHERE unknown
UNION ALL SELECT block_id, 'not tracked', NULL, NULL FROM j WHERE untracked
UNION ALL SELECT block_id, 'specimen_id', t1, l1 FROM both_sides WHERE t1 IS DISTINCT FROM l1
UNION ALL SELECT block_id, 'part_inst', t2, l2 FROM both_sides WHERE t2 IS DISTINCT FROM l2
UNION ALL SELECT block_id, 'block_inst', t3, l3 FROM both_sides WHERE t3 IS DISTINCT FROM l3
UNION ALL SELECT block_id, 'patient', t4, l4 FROM both_sides WHERE t4 IS DISTINCT FROM l4
"""
