"""Matching stain orders to tissue blocks and expanding them into slides.

Three passes run after each order sync:

* build: orders whose block instance matches a tracked block become slides
  ``HSLD{accession}_{part}_{block}.{stain}.{n}`` for n = 1..slide_count, are merged
  into the slide table, linked back to their orders, and take the order's status.
* recover orphans: an order left unlinked because its block was re-created in the
  LIS is matched by the block's designator (label) instead of its instance.
* back-fill: an order naming a block the tracking side never saw gets that block
  from the LIS (as never engraved), and its slides are made.

Every lookup is a join on order or block keys; slide numbers come from
``explode(sequence(1, slide_count))``, so no tally table or nested loop is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labflow.functions import audit
from labflow.functions.barcodes import block_barcode
from labflow.functions.timefmt import ts_lit
from labflow.operators.orders import ORDER_KEY, poll_number

DEFAULT_SITE = "HISTO-MAIN"
BLOCK_KEY = ["specimen_id", "part_inst", "block_inst"]
SLIDE_ORDER_KEY = ["specimen_id", "part_inst", "block_inst", "stain_inst"]

EXPANDED_COLS = ["slide_id", "block_id", "order_link", "specimen_id", "part_inst", "block_inst", "stain_inst",
                 "slide_inst", "slide_count", "stain_id", "stain_label", "site"]

# Slide fields refreshed from a re-expanded order; print and tray state are never touched.
REFRESHED = ["block_id", "order_link", "block_inst", "slide_count", "stain_id", "stain_label", "sync_id"]


def _order_link(accession: Column, part: Column, block: Column, stain_inst: Column) -> Column:
    return F.concat(accession, F.lit("_"), part, F.lit("_"), block, F.lit("."), stain_inst.cast("string"))


def _explode_slides(matched: DataFrame, site: str) -> DataFrame:
    """One row per slide of each matched order (``slide_count`` NULL or below 1 gives none)."""
    link = _order_link(F.col("b_accession_id"), F.col("b_part_label"), F.col("b_block_label"), F.col("stain_inst"))
    return (
        matched.filter(F.col("slide_count") >= 1)
        .withColumn("order_link", link)
        .withColumn("slide_inst", F.explode(F.sequence(F.lit(1), F.col("slide_count"))))
        .withColumn("slide_id", F.concat(F.lit("HSLD"), F.col("order_link"), F.lit("."),
                                         F.col("slide_inst").cast("string")))
        .withColumn("site", F.lit(site))
    )


def _block_side(blocks: DataFrame) -> DataFrame:
    return blocks.select(
        "block_id", "specimen_id", "part_inst", F.col("block_inst").alias("b_block_inst"),
        F.col("accession_id").alias("b_accession_id"), F.col("part_label").alias("b_part_label"),
        F.col("block_label").alias("b_block_label"), F.col("patient").alias("b_patient"),
    )


def _slide_rows(exploded: DataFrame) -> DataFrame:
    """Expanded slides with the order and block fields a new slide row needs."""
    return exploded.select(
        *EXPANDED_COLS,
        F.col("b_accession_id").alias("accession_id"), F.col("b_part_label").alias("part_label"),
        F.col("b_block_label").alias("block_label"), "ordered_at", "ordered_by", "department_id",
        F.col("b_patient").alias("patient"), poll_number(F.col("last_synced_at")).alias("sync_id"),
    )


def expand_slides(orders: DataFrame, blocks: DataFrame, site: str = DEFAULT_SITE, repeats: bool = False) -> DataFrame:
    """Slides of orders whose (specimen, part, block instance) is a tracked block; instance 0 never matches.

    With ``repeats``, a slide id may have several rows, which :func:`sync_slides` takes as one.
    """
    o = orders.filter(F.col("block_inst") != 0).select(
        "specimen_id", "part_inst", "block_inst", "stain_inst", "slide_count", "stain_id", "stain_label",
        "ordered_at", "ordered_by", "department_id", "last_synced_at",
    )
    b = _block_side(blocks)
    matched = o.join(
        b, (o.specimen_id == b.specimen_id) & (o.part_inst == b.part_inst) & (o.block_inst == b.b_block_inst), "inner"
    ).drop(b.specimen_id, b.part_inst)
    slides = _slide_rows(_explode_slides(matched, site))
    return slides if repeats else slides.dropDuplicates(["slide_id"])


def orphaned_orders(orders: DataFrame, slides: DataFrame, expanded: DataFrame, blocks: DataFrame,
                    cursor: dt.datetime | str) -> DataFrame:
    """Unlinked orders (no slide with their four keys) whose case part still has tracked blocks."""
    candidates = orders.filter((F.col("block_inst") != 0) & (F.col("status_date") > ts_lit(cursor))).select(
        *SLIDE_ORDER_KEY
    )
    known = slides.select(*SLIDE_ORDER_KEY).unionByName(expanded.select(*SLIDE_ORDER_KEY))
    parts = blocks.select("specimen_id", "part_inst")
    return (
        candidates.join(known, SLIDE_ORDER_KEY, "left_anti")
        .join(parts, ["specimen_id", "part_inst"], "left_semi")
        .distinct()
    )


def source_block_labels(source_blocks: DataFrame) -> DataFrame:
    """One LIS block designator per (specimen, part, block instance)."""
    return source_blocks.groupBy(*BLOCK_KEY).agg(F.min("block_label").alias("block_label"))


def resolve_block_labels(orphans: DataFrame, source_blocks: DataFrame) -> DataFrame:
    """The LIS designator of each orphan's block; NULL when the LIS has no such block."""
    return orphans.join(source_block_labels(source_blocks), BLOCK_KEY, "left").select(
        *SLIDE_ORDER_KEY, "block_label"
    )


def expand_orphan_slides(labelled: DataFrame, orders: DataFrame, blocks: DataFrame,
                         site: str = DEFAULT_SITE) -> DataFrame:
    """Slides of orphans matched to a tracked block of the same part by designator.

    The slides take the tracked block's instance, not the order's.
    """
    details = orders.select(
        "specimen_id", "part_inst", "stain_inst", "slide_count", "stain_id", "stain_label", "ordered_at",
        "ordered_by", "department_id", "last_synced_at",
    )
    o = labelled.filter(F.col("block_label").isNotNull()).drop("block_inst").join(
        details, ["specimen_id", "part_inst", "stain_inst"], "inner"
    )
    b = _block_side(blocks)
    matched = o.join(
        b,
        (o.specimen_id == b.specimen_id) & (o.part_inst == b.part_inst) & (o.block_label == b.b_block_label),
        "inner",
    ).drop(b.specimen_id, b.part_inst).withColumn("block_inst", F.col("b_block_inst"))
    return _slide_rows(_explode_slides(matched, site)).dropDuplicates(["slide_id"])


def upsert_slides(slides: DataFrame, new: DataFrame, origin: str, as_of: dt.datetime | str) -> DataFrame:
    """Merge expanded slides into the slide table by ``slide_id``.

    Existing ids get order and block fields refreshed and one more update; print and
    tray state stay. New ids are inserted with print and tray state empty. Ids only
    in the table are unchanged, so a lower slide count removes nothing. A missing id (its block
    lacks a designator) counts as one id, so that repeated syncs don't pile up such slides.
    """
    joined = _with_new_slides(slides, [new])
    return _refreshed(joined, slides.schema, set(new.columns), 0, origin, as_of).select(*slides.columns)


def sync_slides(slides: DataFrame, passes: list[tuple[DataFrame, str]], as_of: dt.datetime | str,
                cascade: Callable[[DataFrame], DataFrame], statuses: DataFrame | None = None) -> DataFrame:
    """:func:`upsert_slides` for the new slides and the origin of each pass in turn, with ``cascade`` after the first.

    All passes meet the slide table in a single join, so that its wide rows aren't shuffled for each.
    With ``statuses`` (of :func:`slide_statuses`), ``cascade`` finds those of each slide id in ``_statuses``.
    """
    joined = _with_new_slides(slides, [new for new, _ in passes], statuses)
    for i, (new, origin) in enumerate(passes):
        joined = _refreshed(joined, slides.schema, set(new.columns), i, origin, as_of)
        joined = cascade(joined) if i == 0 else joined
    return joined.select(*slides.columns)


def _with_new_slides(slides: DataFrame, passes: list[DataFrame], statuses: DataFrame | None = None) -> DataFrame:
    """All old and new slide ids, with ``_exists`` on old ones and the new rows of each pass in ``_new0``, ``_new1``, ...

    Ids are compared inside a struct, where a missing id equals another one. The new rows are so grouped
    and joined by the same key, in one shuffle.
    """
    key = F.struct(F.col("slide_id").alias("id")).alias("_key")
    new = [n.select(key, F.struct(*n.columns).alias(f"_new{i}")) for i, n in enumerate(passes)]
    if statuses is not None:
        new.append(statuses.select(key, F.struct(*[c for c in statuses.columns if c != "slide_id"]).alias("_status")))
    rows = new[0]
    if len(new) > 1:
        rows = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), new).groupBy("_key").agg(
            *(F.first(f"_new{i}", ignorenulls=True).alias(f"_new{i}") for i in range(len(passes))),
            *([] if statuses is None else [F.collect_set("_status").alias("_statuses")]))
    return slides.select("*", key, F.lit(True).alias("_exists")).join(rows, "_key", "full_outer").withColumn(
        "slide_id", F.col("_key.id")).drop("_key")


def _refreshed(joined: DataFrame, schema: T.StructType, given: set[str], number: int, origin: str,
               as_of: dt.datetime | str) -> DataFrame:
    """Rows of :func:`_with_new_slides` after pass ``number``; those that only later passes add stay without ``_exists``."""
    exists, has_new = F.col("_exists").isNotNull(), F.col(f"_new{number}").isNotNull()
    stamp = audit.stamp(ts_lit(as_of))
    out = []
    for field in schema:
        c, nc = field.name, f"_new{number}.{field.name}"
        if c == "slide_id":
            out.append(F.col(c))
        elif c in REFRESHED and c in given:
            out.append(F.when(has_new, F.col(nc)).otherwise(F.col(c)).alias(c))
        elif c == "times_updated":
            out.append(
                F.when(exists & has_new, F.coalesce(F.col(c), F.lit(0)) + 1)
                .when(exists, F.col(c)).otherwise(F.lit(0)).alias(c)
            )
        elif c == "audit":
            note = F.when(exists, audit.entry(stamp, f" updated by {origin}."))\
                .otherwise(audit.entry(stamp, f" created by {origin}."))
            out.append(F.when(has_new, audit.append(F.col(c), note)).otherwise(F.col(c)).alias(c))
        elif c == "note":
            out.append(F.when(exists & has_new, F.lit(f"Refreshed by {origin}.")).otherwise(F.col(c)).alias(c))
        elif c in ("printed", "to_print"):
            out.append(F.when(exists, F.col(c)).otherwise(F.lit(False)).alias(c))
        elif c == "times_printed":
            out.append(F.when(exists, F.col(c)).otherwise(F.lit(0)).alias(c))
        elif c == "synced_at":
            out.append(F.when(has_new, ts_lit(as_of)).otherwise(F.col(c)).alias(c))
        elif c in given:
            out.append(F.when(exists, F.col(c)).otherwise(F.col(nc)).alias(c))
        else:
            out.append(F.when(exists, F.col(c)).otherwise(F.lit(None).cast(field.dataType)).alias(c))
    later = [c for c in joined.columns if c == "_statuses" or c.startswith("_new") and int(c[4:]) > number]
    return joined.select(*out, F.when(exists | has_new, F.lit(True)).alias("_exists"), *later)


def link_orders_by_instance(orders: DataFrame, slides: DataFrame, blocks: DataFrame) -> DataFrame:
    """Unlinked orders take the smallest order link among the slides of their block with their stain instance.

    The block's own keys decide, since a slide may still carry those of an earlier instance.
    """
    links = (
        slides.filter(F.col("order_link").isNotNull()).select("block_id", "stain_inst", "order_link")
        .join(blocks.select("block_id", *BLOCK_KEY), "block_id")
        .groupBy(*SLIDE_ORDER_KEY).agg(F.min("order_link").alias("_link"))
    )
    return (
        orders.join(links, SLIDE_ORDER_KEY, "left")
        .withColumn("order_link", F.coalesce(F.col("order_link"), F.col("_link")))
        .drop("_link")
    )


def link_orders_by_label(orders: DataFrame, slides: DataFrame, blocks: DataFrame,
                         cursor: dt.datetime | str) -> DataFrame:
    """Still-unlinked orders synced after the cursor take a link by their block's designator."""
    links = (
        slides.filter(F.col("order_link").isNotNull())
        .select("block_id", "specimen_id", "part_inst", "stain_inst", "order_link")
        .join(blocks.select("block_id", F.col("block_label").alias("_label")), "block_id")
        .groupBy("specimen_id", "part_inst", "_label", "stain_inst").agg(F.min("order_link").alias("_link"))
    )
    eligible = (
        F.col("order_link").isNull() & (F.col("last_synced_at") > ts_lit(cursor)) & F.col("block_label").isNotNull()
    )
    o = orders.withColumn("_label", F.when(eligible, F.col("block_label")))
    return (
        o.join(links, ["specimen_id", "part_inst", "_label", "stain_inst"], "left")
        .withColumn("order_link", F.coalesce(F.col("order_link"), F.col("_link")))
        .drop("_link", "_label")
    )


def attach_block_labels(orders: DataFrame, labelled: DataFrame) -> DataFrame:
    """Store resolved LIS designators on their orders; other orders keep theirs."""
    labels = labelled.filter(F.col("block_label").isNotNull()).select(
        "specimen_id", "part_inst", "stain_inst", F.col("block_label").alias("_label")
    ).dropDuplicates(["specimen_id", "part_inst", "stain_inst"])
    return (
        orders.join(labels, ["specimen_id", "part_inst", "stain_inst"], "left")
        .withColumn("block_label", F.coalesce(F.col("_label"), F.col("block_label")))
        .drop("_label")
    )


def link_orders(orders: DataFrame, slides: DataFrame, blocks: DataFrame, labelled: DataFrame,
                cursor: dt.datetime | str) -> DataFrame:
    """:func:`link_orders_by_instance`, :func:`attach_block_labels` and :func:`link_orders_by_label` in turn.

    Orders that are still unlinked then take the smallest link of the slides made for them, whatever their
    block is now. Each order meets the links of all its slides once, as a list, so that no step shuffles the orders again.
    """
    b = blocks.select(F.col("block_id").alias("_id"), *[F.col(c).alias(f"_{c}") for c in (*BLOCK_KEY, "block_label")])
    found = slides.filter(F.col("order_link").isNotNull()).select("block_id", *ORDER_KEY, "order_link").join(
        b, F.col("block_id") == F.col("_id"), "left")

    def link(specimen, part, inst, label, own):
        return F.struct(F.col(specimen).alias("specimen_id"), F.col(part).alias("part_inst"), F.col("stain_inst"), F.struct(
            inst.cast("int").alias("inst"), label.cast("string").alias("label"), F.lit(own).alias("own"), F.col("order_link").alias("link")).alias("to"))

    # A slide counts by its own keys, and for the block instance by those of its block; mostly they are the same.
    inst, label, none = F.col("_block_inst"), F.col("_block_label"), F.lit(None)
    same = (F.col("specimen_id") == F.col("_specimen_id")) & (F.col("part_inst") == F.col("_part_inst"))
    both = F.array(link("specimen_id", "part_inst", none, label, True), link("_specimen_id", "_part_inst", inst, none, False))
    links = found.select(F.inline(F.when(same, F.array(link("specimen_id", "part_inst", inst, label, True))).otherwise(both))).groupBy(
        *ORDER_KEY).agg(F.collect_set("to").alias("_links"))

    def least(fits):
        return F.array_min(F.transform(F.filter("_links", fits), lambda to: to["link"]))

    late = (F.col("last_synced_at") > ts_lit(cursor)) & F.col("block_label").isNotNull()
    return (
        attach_block_labels(orders.join(links, ORDER_KEY, "left"), labelled)
        .withColumn("order_link", F.coalesce(
            "order_link", least(lambda to: to["inst"] == F.col("block_inst")),
            F.when(late, least(lambda to: to["own"] & (to["label"] == F.col("block_label")))), least(lambda to: to["own"])))
        .select(*orders.columns)
    )


def order_statuses(orders: DataFrame, codes: DataFrame, staff: DataFrame) -> DataFrame:
    """Status name, print flag, print increment and latest poll of the orders whose status and status author are known."""
    statuses = codes.filter(F.col("code_set") == "stain_status").dropDuplicates(["code"]).select(
        F.col("code").alias("status_id"), F.col("name").alias("_name"), F.col("flag").alias("_flag"),
        F.col("num_value").alias("_inc"),
    )
    people = staff.select(F.col("person_id").alias("status_by")).distinct()
    return (
        orders.join(statuses, "status_id", "inner")
        .join(people, "status_by", "inner")
        .select(*SLIDE_ORDER_KEY, "_name", "_flag", "_inc", poll_number(F.col("last_synced_at")).alias("_poll"))
    )


def slide_statuses(slides: DataFrame, new: DataFrame, statuses: DataFrame) -> DataFrame:
    """The :func:`order_statuses` of each old or new slide id, whatever block instance the order names."""
    keys = ["slide_id", *ORDER_KEY]
    return slides.select(*keys).unionByName(new.select(*keys)).join(statuses, ORDER_KEY)


def cascade_order_status(slides: DataFrame, orders: DataFrame, codes: DataFrame, staff: DataFrame,
                         as_of: dt.datetime | str) -> DataFrame:
    """Slides of synced orders take the order's status name, print flag, print increment and latest poll.

    Orders whose status or status author is unknown are skipped. Printed and
    cancelled slides are overwritten as well.
    """
    touched = order_statuses(orders, codes, staff).dropDuplicates(SLIDE_ORDER_KEY)
    return _take_status(slides.join(touched, SLIDE_ORDER_KEY, "left"), as_of).select(*slides.columns)


def cascade_listed_status(slides: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """:func:`cascade_order_status` for slides that hold the statuses of their id in ``_statuses``."""
    own = F.get(F.filter("_statuses", lambda s: reduce(Column.__and__, [s[c] == F.col(c) for c in SLIDE_ORDER_KEY])), F.lit(0))
    found = slides.withColumn("_own", own).select("*", *[F.col(f"_own.{c}").alias(c) for c in ("_name", "_flag", "_inc", "_poll")])
    return _take_status(found, as_of).select(*slides.columns)


def _take_status(slides: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    hit = F.col("_name").isNotNull()
    note = audit.entry(audit.stamp(ts_lit(as_of)), " status ", F.col("_name"), " from the LIS.")
    return slides.withColumns({
        "status": F.when(hit, F.col("_name")).otherwise(F.col("status")),
        "sync_id": F.coalesce("_poll", "sync_id"),
        "to_print": F.when(hit, F.col("_flag")).otherwise(F.col("to_print")),
        "times_printed": F.when(hit, F.coalesce(F.col("times_printed"), F.lit(0)) + F.coalesce(F.col("_inc"), F.lit(0)))
        .otherwise(F.col("times_printed")),
        "audit": F.when(hit, audit.append(F.col("audit"), note)).otherwise(F.col("audit")),
    })


def unmatched_orders(orders: DataFrame, source_blocks: DataFrame, blocks: DataFrame) -> DataFrame:
    """Orders naming a block unknown by instance and by designator; repeats kept."""
    o = orders.filter(F.col("block_inst") != 0).select(*BLOCK_KEY)
    by_instance = blocks.select(*BLOCK_KEY).distinct()
    by_label = (
        o.distinct()
        .join(source_block_labels(source_blocks), BLOCK_KEY, "inner")
        .join(blocks.select("specimen_id", "part_inst", "block_label").distinct(),
              ["specimen_id", "part_inst", "block_label"], "inner")
        .select(*BLOCK_KEY)
        .distinct()
    )
    return o.join(by_instance, BLOCK_KEY, "left_anti").join(by_label, BLOCK_KEY, "left_anti")


def lis_patient() -> Column:
    """The patient of an LIS block as "last,first middle"; NULL without a patient id."""
    return F.when(
        F.col("patient_id").isNotNull(),
        F.concat(
            F.coalesce(F.col("last_name"), F.lit("")), F.lit(","), F.coalesce(F.col("first_name"), F.lit("")),
            F.lit(" "), F.coalesce(F.col("middle_name"), F.lit("")),
        ),
    )


def source_block_details(keys: DataFrame, source_blocks: DataFrame) -> DataFrame:
    """LIS case, part, block and patient details for the given block keys."""
    lis = source_blocks.dropDuplicates(BLOCK_KEY)
    return keys.select(*BLOCK_KEY).distinct().join(lis, BLOCK_KEY, "inner").select(
        block_barcode(F.col("accession_id"), F.col("part_label"), F.col("block_label")).alias("block_id"),
        "specimen_id", "accession_id", "specimen_year", "specimen_number", "part_inst", "block_inst",
        "part_label", "block_label", lis_patient().alias("patient"), "part_type", "part_description", "received_at",
        "department_id", "pieces",
    )


def unengraved_blocks(blocks: DataFrame, details: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One never-engraved block per block id that ``blocks`` lacks (lowest instance wins)."""
    fresh = (
        details.filter(F.col("block_id").isNotNull())
        .groupBy("block_id")
        .agg(F.min_by(F.struct(*[c for c in details.columns if c != "block_id"]), "block_inst").alias("d"))
        .select("block_id", "d.*")
        .join(blocks.select("block_id"), "block_id", "left_anti")
    )
    note = audit.entry(audit.stamp(ts_lit(as_of)), " added from the LIS without engraving.")
    cols, given = [], set(fresh.columns)
    for field in blocks.schema:
        c, typ = field.name, field.dataType
        if c in given:
            cols.append(F.col(c).cast(typ).alias(c))
        elif c == "times_engraved":
            cols.append(F.lit(0).alias(c))
        elif c in ("embedded", "any_printed"):
            cols.append(F.lit(False).alias(c))
        elif c == "audit":
            cols.append(note.alias(c))
        else:
            cols.append(F.lit(None).cast(typ).alias(c))
    return fresh.select(*cols)
