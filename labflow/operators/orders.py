"""The LIS stain-order feed: typing, change selection, order state and the sync log.

The LIS is polled every five minutes; each poll lands the orders changed since the
last one. The same order appears in many polls, whole polls can be delivered twice,
and rows can land late. Order state is rebuilt from the feed per key with ordered
aggregates (first and last row by poll time), so several changes to one order in
one batch are applied as if one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labflow.functions.timefmt import ts_lit, wall_clock

ORDER_KEY = ["specimen_id", "part_inst", "stain_inst"]

NORMALIZED_COLS = [
    "specimen_id", "part_inst", "stain_inst", "stain_id", "block_inst", "ordered_at", "ordered_by", "slide_count",
    "status_id", "status_date", "status_by", "stain_label", "department_id", "log_comment", "polled_at",
]

CHANGED_COLS = ["specimen_id", "part_inst", "stain_inst", "stain_id", "block_inst", "slide_count", "status_id",
                "status_date", "polled_at"]

# Fields taken from an order's latest feed row; stain and block instance come from its first.
LATEST_FIELDS = ["status_id", "status_date", "slide_count", "stain_label", "department_id", "ordered_by",
                 "ordered_at", "status_by"]

ORDER_STATE_COLS = [
    "specimen_id", "part_inst", "stain_inst", "stain_id", "block_inst", "status_id", "status_date", "slide_count",
    "stain_label", "department_id", "ordered_by", "ordered_at", "first_synced_at", "last_synced_at",
    "times_updated", "order_link", "block_label",
]


def clean_text(col):
    """Surrounding white space removed; empty text and the word 'null' (any case) become NULL."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when((trimmed == "") | (F.lower(trimmed) == "null"), F.lit(None).cast("string")).otherwise(trimmed)


def normalize_orders(raw: DataFrame) -> DataFrame:
    """Distinct feed rows with clean text and block instance 0 meaning "no block"."""
    d = raw.distinct()
    cols = []
    for field in raw.schema.fields:
        if field.name not in NORMALIZED_COLS:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = clean_text(c)
        if field.name == "block_inst":
            c = F.coalesce(c, F.lit(0))
        cols.append(c.alias(field.name))
    return d.select(*cols).select(*NORMALIZED_COLS)


def changed_orders(feed: DataFrame, cursor: dt.datetime | str, limit: int | None = None) -> DataFrame:
    """Feed rows with ``status_date`` after the cursor; with ``limit``, capped without splitting ties.

    The cap finds the status date of the N-th oldest row with a bounded top-N and
    keeps every row up to and including that date.
    """
    rows = feed.filter(F.col("status_date") > ts_lit(cursor)).distinct()
    if limit is not None:
        nth = rows.select("status_date").orderBy("status_date").limit(int(limit)).agg(
            F.max("status_date").alias("d")
        ).collect()[0]["d"]
        rows = rows.filter(F.col("status_date") <= ts_lit(nth)) if nth is not None else rows.limit(0)
    return rows.select(*CHANGED_COLS).orderBy("status_date")


def order_state(feed: DataFrame, cursor: dt.datetime | str) -> DataFrame:
    """One row per order key from the feed rows after the cursor, starting from no orders.

    Rows of a key apply in poll order, then status date (remaining columns break
    ties so the result never depends on row order).
    """
    # Copies of a row share its order key, so one shuffle by that key serves both steps.
    rows = feed.filter(F.col("status_date") > ts_lit(cursor)).repartition(*ORDER_KEY).distinct()
    tie = [c for c in rows.columns if c not in ORDER_KEY]
    order = F.struct(F.col("polled_at"), F.col("status_date"), *[F.col(c) for c in tie if c not in ("polled_at", "status_date")])
    latest = F.struct(*[F.col(c) for c in LATEST_FIELDS])
    return (
        rows.groupBy(*ORDER_KEY)
        .agg(
            F.min_by(F.struct("stain_id", "block_inst"), order).alias("_first"),
            F.max_by(latest, order).alias("_last"),
            F.min("polled_at").alias("first_synced_at"),
            F.max("polled_at").alias("last_synced_at"),
            F.count(F.lit(1)).cast("int").alias("times_updated"),
        )
        .select(
            *ORDER_KEY,
            F.col("_first.stain_id").alias("stain_id"),
            F.coalesce(F.col("_first.block_inst"), F.lit(0)).alias("block_inst"),
            *[F.col(f"_last.{c}").alias(c) for c in LATEST_FIELDS],
            "first_synced_at", "last_synced_at", "times_updated",
            F.lit(None).cast("string").alias("order_link"),
            F.lit(None).cast("string").alias("block_label"),
        )
    )


def carry_links(state: DataFrame, stored: DataFrame) -> DataFrame:
    """Order state with the links and block designators that an earlier run stored."""
    links = stored.select(*ORDER_KEY, F.col("order_link").alias("_link"), F.col("block_label").alias("_label"))
    return (state.join(links, ORDER_KEY, "left").withColumn("order_link", F.col("_link"))
            .withColumn("block_label", F.col("_label")).drop("_link", "_label"))


def mark_due(state: DataFrame, slides: DataFrame) -> DataFrame:
    """Add ``due``: whether an order was polled after its slides were last synced, or has no synced slides."""
    synced = slides.groupBy(*ORDER_KEY).agg(F.max("sync_id").alias("_synced"))
    due = F.col("_synced").isNull() | (poll_number(F.col("last_synced_at")) > F.col("_synced"))
    return state.join(synced, ORDER_KEY, "left").withColumn("due", due).drop("_synced")


def status_history(feed: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every status an order had, with its start and end, however late the feed reported it.

    Of several rows for one moment the latest poll counts, then the greatest status id. A status that
    comes back after another one is a period of its own. ``statuses`` has ``code`` and ``name``.
    """
    moments = feed.groupBy(*ORDER_KEY, "status_date").agg(F.max(F.struct("polled_at", "status_id"))["status_id"].alias("status_id"))
    order = Window.partitionBy(*ORDER_KEY).orderBy("status_date")
    starts = moments.withColumn("_before", F.lag("status_id").over(order)).filter(~F.col("_before").eqNullSafe(F.col("status_id")))
    names = statuses.select(F.col("code").alias("status_id"), F.col("name").alias("status"))
    return (
        starts.withColumn("period", F.row_number().over(order))
        .withColumn("until_at", F.lead("status_date").over(order))
        .join(names, "status_id", "left")
        .select(*ORDER_KEY, "period", "status_id", "status", F.col("status_date").alias("from_at"), "until_at")
    )


def poll_slot(col):
    """Start of the five-minute poll slot of a landing time."""
    return wall_clock(col, (F.minute(col) / 5).cast("int") * 5, F.lit(0))


def poll_number(col):
    """The id of the poll slot a landing time falls into: five-minute slots since 1970."""
    epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    return F.floor(F.timestamp_diff("MINUTE", epoch, col) / 5)


def sync_run_log(feed: DataFrame, cursor: dt.datetime | str) -> DataFrame:
    """One row per non-empty poll slot: id, time, status, latest status date and row count.

    Copies of a row count once. Rows of the same moments are told apart by a hash of all columns and of
    which are NULL, so whole rows aren't shuffled.
    """
    row = F.xxhash64(*feed.columns, F.array(*[F.isnull(c) for c in feed.columns]))
    rows = feed.filter(F.col("status_date") > ts_lit(cursor)).select("polled_at", "status_date", row.alias("row")).distinct()
    slot = poll_slot(F.col("polled_at"))
    return (
        rows.groupBy(slot.alias("synced_at"))
        .agg(F.max("status_date").alias("latest_status_date"), F.count(F.lit(1)).alias("row_count"))
        .select(
            poll_number(F.col("synced_at")).alias("sync_id"),
            "synced_at", F.lit("Success").alias("status"), "latest_status_date", "row_count",
        )
    )
