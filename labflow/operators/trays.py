"""Tray fillings: the current filling of each tray, tray contents and case completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILLING_FIELDS = ["distribution_id", "status", "location_id", "ready_at"]


def current_distributions(fillings: DataFrame) -> DataFrame:
    """Per tray, the filling with the highest ``distribution_id`` (not the latest time).

    A grouped ``max_by`` rather than a ranking window: it combines map-side, so a tray
    reused for a large share of all fillings is still reduced in parallel.
    """
    return (
        fillings.filter(F.col("tray").isNotNull())
        .groupBy("tray")
        .agg(F.max_by(F.struct(*FILLING_FIELDS), F.col("distribution_id")).alias("f"))
        .select("tray", *[F.col(f"f.{c}").alias(c) for c in FILLING_FIELDS])
    )


def tray_counts(slides: DataFrame, fillings: DataFrame) -> DataFrame:
    """Slides and distinct blocks per filling; 0 for an empty filling."""
    counts = (
        slides.filter(F.col("distribution_id").isNotNull())
        .groupBy("distribution_id")
        .agg(F.count(F.lit(1)).alias("slide_count"), F.countDistinct("block_id").alias("block_count"))
    )
    return (
        fillings.select("distribution_id").distinct()
        .join(counts, "distribution_id", "left")
        .select(
            "distribution_id",
            F.coalesce("slide_count", F.lit(0).cast("bigint")).alias("slide_count"),
            F.coalesce("block_count", F.lit(0).cast("bigint")).alias("block_count"),
        )
    )


def slides_per_case(slides: DataFrame) -> DataFrame:
    """All slides of each case, any status."""
    return slides.groupBy("accession_id").agg(F.count(F.lit(1)).alias("slide_count"))


def tray_case_completeness(slides: DataFrame, split_by_order_size: bool = False) -> DataFrame:
    """Per filling and case: slides in the tray, slides of the case, and the difference.

    With ``split_by_order_size`` the counts are also grouped by each order's slide
    count, which reproduces the older per-order-size behaviour.
    """
    keys = ["accession_id"] + (["slide_count"] if split_by_order_size else [])
    in_tray = (
        slides.filter(F.col("distribution_id").isNotNull())
        .groupBy("distribution_id", *keys)
        .agg(F.count(F.lit(1)).alias("in_tray"))
    )
    totals = slides.groupBy(*[F.col(k).alias(f"_total_{k}") for k in keys]).agg(
        F.count(F.lit(1)).alias("total")
    )
    on = [F.col(k).eqNullSafe(F.col(f"_total_{k}")) for k in keys]
    return (
        in_tray.join(totals, on[0] if len(on) == 1 else on[0] & on[1], "inner")
        .select(
            "distribution_id", *keys, "in_tray", "total",
            (F.col("total") - F.col("in_tray")).alias("missing"),
        )
    )


def tray_manifest(slides: DataFrame, fillings: DataFrame) -> DataFrame:
    """Every slide in each tray's current filling with its case's completeness."""
    current = current_distributions(fillings).select("tray", "distribution_id")
    completeness = tray_case_completeness(slides)
    members = slides.select("slide_id", "accession_id", "distribution_id").join(current, "distribution_id", "inner")
    case_counts = completeness.select(
        F.col("distribution_id").alias("_c_filling"), F.col("accession_id").alias("_c_case"),
        "in_tray", "total", "missing",
    )
    return (
        members.join(
            case_counts,
            (F.col("distribution_id") == F.col("_c_filling")) & F.col("accession_id").eqNullSafe(F.col("_c_case")),
            "left",
        )
        .select("tray", "distribution_id", "slide_id", "accession_id", "in_tray", "total", "missing")
        .orderBy("tray", "slide_id")
    )
