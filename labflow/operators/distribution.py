"""Courier hand-off reports: which blocks went to which location, and on which run.

A slide is handed off when its tray filling (``distribution_id``) becomes ready for
the courier. All reports start from the same join of slides to fillings, filtered on
the filling's ``ready_at`` first so the time predicate reaches the Parquet scan and
only recent fillings meet the (much larger) slide table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labflow.functions.calendar import RUN_NAMES, RunHours, calendar_for_dates, day_runs, run1_start
from labflow.functions.timefmt import to_datetime, ts_lit

FILLING_COLS = ["distribution_id", "location_id", "tray", "ready_at"]


def handoffs(slides: DataFrame, fillings: DataFrame, condition: Column | None) -> DataFrame:
    """Slides joined to the fillings that satisfy ``condition`` (a predicate on ``ready_at``)."""
    f = fillings.select(*FILLING_COLS)
    if condition is not None:
        f = f.filter(condition)
    return slides.join(f, "distribution_id", "inner")


def distributed_slides(slides: DataFrame, fillings: DataFrame, since: dt.datetime | str) -> DataFrame:
    """Slides whose filling became ready strictly after ``since`` (any slide status)."""
    s = slides.select("slide_id", "block_id", "accession_id", "distribution_id")
    return handoffs(s, fillings, F.col("ready_at") > ts_lit(since)).select(
        "slide_id", "block_id", "accession_id", "distribution_id", "location_id", "tray", "ready_at"
    )


def blocks_by_location(distributed: DataFrame) -> DataFrame:
    """Distinct blocks per location, unknown and NULL locations included."""
    return distributed.groupBy("location_id").agg(F.countDistinct("block_id").alias("block_count"))


def distributed_blocks(distributed: DataFrame) -> DataFrame:
    return distributed.select("block_id", "location_id", "ready_at").distinct()


def distributed_block_total(distributed: DataFrame) -> DataFrame:
    return distributed.agg(F.countDistinct("block_id").alias("block_count"))


def location_board(slides: DataFrame, fillings: DataFrame, locations: DataFrame, hours: RunHours,
                   as_of: dt.datetime | str, policy: str = "inline") -> DataFrame:
    """Distinct blocks per known location since run 1 of ``as_of``'s date began."""
    since = run1_start(as_of, hours, policy)
    counts = blocks_by_location(distributed_slides(slides, fillings, since))
    return (
        counts.join(locations.select("location_id", "sort_value"), "location_id", "inner")
        .select(
            F.regexp_replace("location_id", "^LOCN", "").alias("location"),
            "block_count",
            "sort_value",
            "location_id",
        )
        .orderBy("sort_value", "location_id")
        .drop("location_id")
    )


def run_matrix(slides: DataFrame, fillings: DataFrame, locations: DataFrame, hours: RunHours,
               as_of: dt.datetime | str, policy: str = "workday") -> DataFrame:
    """Distinct blocks per location on each of the day's four runs, and in total.

    Aggregates in two steps instead of five distinct counts: first one row per
    (location, block) with a flag per run, then a sum of flags per location. Both
    steps combine map-side, so a location that receives most blocks does not end up
    in one oversized task. Empty cells are NULL; every location is listed.
    """
    runs = day_runs(to_datetime(as_of).date(), hours, policy)
    start = runs[0][1]
    per_block = (
        handoffs(slides.select("block_id", "distribution_id"), fillings, F.col("ready_at") >= ts_lit(start))
        .filter(F.col("block_id").isNotNull())
        .groupBy("location_id", "block_id")
        .agg(
            *[
                F.max(((F.col("ready_at") >= ts_lit(s)) & (F.col("ready_at") < ts_lit(e))).cast("int"))
                .alias(f"run{k}")
                for k, s, e in runs
            ],
            F.max((F.col("ready_at") > ts_lit(start)).cast("int")).alias("total"),
        )
    )
    cells = ["run1", "run2", "run3", "run4", "total"]
    per_location = per_block.groupBy("location_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in cells]
    )
    return (
        locations.select("location_id", "abbreviation", "sort_value")
        .join(per_location, "location_id", "left")
        .select(
            "location_id", "abbreviation", "sort_value",
            *[F.nullif(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in cells],
        )
        .orderBy("sort_value", "location_id")
    )


def run_series(matrix: DataFrame, include_total: bool = False) -> DataFrame:
    """One row per (run, location) cell of the run matrix; NULL cells kept."""
    cells = ["run1", "run2", "run3", "run4"] + (["total"] if include_total else [])
    return matrix.unpivot(["location_id"], cells, "run", "block_count").select(
        "run", "location_id", "block_count"
    )


def location_run_summary(slides: DataFrame, fillings: DataFrame, locations: DataFrame, hours: RunHours,
                         as_of: dt.datetime | str, policy: str = "workday") -> DataFrame:
    """Cases, blocks and slides per location for the four runs and the day so far.

    Each slide falls in at most one run plus the day total, so it is expanded into
    at most two interval rows before one grouped aggregation. Every location gets
    all five rows; empty cells are 0.
    """
    as_of_dt = to_datetime(as_of)
    runs = day_runs(as_of_dt.date(), hours, policy)
    intervals = [(RUN_NAMES[k - 1], s, e) for k, s, e in runs] + [("Total", runs[0][1], as_of_dt)]
    lo = min(s for _, s, _ in intervals)
    hi = max(e for _, _, e in intervals)
    hits = F.filter(
        F.array(*[
            F.when((F.col("ready_at") >= ts_lit(s)) & (F.col("ready_at") < ts_lit(e)), F.lit(name))
            for name, s, e in intervals
        ]),
        lambda x: x.isNotNull(),
    )
    window = (F.col("ready_at") >= ts_lit(lo)) & (F.col("ready_at") < ts_lit(hi))
    counted = (
        handoffs(slides.select("slide_id", "block_id", "accession_id", "distribution_id"), fillings, window)
        .select("location_id", "accession_id", "block_id", F.explode(hits).alias("run"))
        .groupBy("location_id", "run")
        .agg(
            F.countDistinct("accession_id").alias("case_count"),
            F.countDistinct("block_id").alias("block_count"),
            F.count(F.lit(1)).alias("slide_count"),
        )
    )
    names = [name for name, _, _ in intervals]
    grid = locations.select("location_id", F.explode(F.array(*[F.lit(n) for n in names])).alias("run"))
    return grid.join(counted, ["location_id", "run"], "left").select(
        "location_id", "run",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("case_count", "block_count", "slide_count")],
    )


# Longest date span (about 55 years) whose four-runs-a-day calendar, some 80,000 small
# rows, is still broadcast to every executor.
BROADCAST_CALENDAR_DAYS = 20_000


def filling_dates(fillings: DataFrame) -> DataFrame:
    return fillings.filter(F.col("ready_at").isNotNull()).select(F.to_date("ready_at").alias("report_date"))


def run_calendar(fillings: DataFrame, hours: RunHours, policy: str = "workday") -> DataFrame:
    """Four run intervals for every date on which a filling became ready."""
    return calendar_for_dates(filling_dates(fillings), hours, policy)


def assign_runs(fillings: DataFrame, hours: RunHours, policy: str = "workday") -> DataFrame:
    """Each hand-off in every run interval containing its ready time.

    The calendar spans the earliest ready date to three days after the latest, so a
    Friday-evening hand-off lands in run 1 of Saturday, Sunday and Monday. A ready
    time can only fall in runs of its own date or the three dates after it, so each
    filling is expanded to those four candidate dates and equi-joined to the
    calendar on the date, with the interval check as a residual filter. The calendar
    is four rows per day of the span; it is broadcast when the span is measured to be
    at most :data:`BROADCAST_CALENDAR_DAYS` days, and shuffled otherwise.
    """
    dated = fillings.filter(F.col("ready_at").isNotNull())
    span = dated.agg(
        F.min(F.to_date("ready_at")).alias("lo"), F.date_add(F.max(F.to_date("ready_at")), 3).alias("hi")
    )
    bounds = span.collect()[0]
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("report_date"))
    calendar = calendar_for_dates(days, hours, policy)
    if bounds["lo"] is not None and (bounds["hi"] - bounds["lo"]).days <= BROADCAST_CALENDAR_DAYS:
        calendar = F.broadcast(calendar)
    candidates = dated.select(
        "distribution_id", "location_id", "ready_at",
        F.explode(F.sequence(F.to_date("ready_at"), F.date_add(F.to_date("ready_at"), 3))).alias("report_date"),
    )
    return (
        candidates.join(calendar, "report_date", "inner")
        .filter((F.col("start_at") <= F.col("ready_at")) & (F.col("ready_at") < F.col("end_at")))
        .select("distribution_id", "location_id", "ready_at", "report_date", "run")
    )


def blocks_by_run(slides: DataFrame, assigned: DataFrame) -> DataFrame:
    return (
        assigned.join(slides.select("distribution_id", "block_id"), "distribution_id", "inner")
        .groupBy("report_date", "run", "location_id")
        .agg(F.countDistinct("block_id").alias("block_count"))
    )


def location_slide_details(slides: DataFrame, fillings: DataFrame, start: dt.datetime | str,
                           end: dt.datetime | str) -> DataFrame:
    """Slides handed off in ``[start, end)``, by location, newest first."""
    window = (F.col("ready_at") >= ts_lit(start)) & (F.col("ready_at") < ts_lit(end))
    return (
        handoffs(slides.select("slide_id", "stain_label", "distribution_id"), fillings, window)
        .select("location_id", "ready_at", "slide_id", "stain_label", "tray")
        .orderBy(F.col("location_id").asc(), F.col("ready_at").desc(), F.col("slide_id").asc())
    )


def resolve_locations(hashes: DataFrame, locations: DataFrame) -> DataFrame:
    """Map link hashes (column ``url_hash``) to a location; unknown hashes give NULL.

    Both sides are compared trimmed and lower-cased; when two locations share a hash
    the smallest id wins.
    """
    def norm(c: Column) -> Column:
        return F.lower(F.trim(c))

    lookup = locations.groupBy(norm(F.col("url_hash")).alias("_h")).agg(F.min("location_id").alias("location_id"))
    given = hashes.select("url_hash").distinct().withColumn("_h", norm(F.col("url_hash")))
    return given.join(lookup, "_h", "left").select("url_hash", "location_id")
