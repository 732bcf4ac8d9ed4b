"""Stain-order sync and engraving ingest jobs.

A sync run reads the LIS order feed after a cursor, rebuilds the order table, logs
the polls, then runs the three matching passes (build, orphan recovery, back-fill).
Each pass gives a small set of changes. Those that several steps read are stored in the
run's output folder, and all passes merge into the slide, order and block tables once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.functions.timefmt import DEFAULT_AS_OF
from labflow.operators import bench, engraving, matching, orders
from labflow.sinks import OutputFolder
from labflow.sources.tables import LabTables, distinct_events

CURSOR = DEFAULT_AS_OF

SYNC_SLIDE_COLS = ["slide_id", "block_id", "order_link", "block_inst", "slide_count", "stain_id", "status",
                   "to_print", "printed", "distribution_id", "times_updated"]


class SyncRun:
    """One order sync over a feed: small sets of changes first, then one merge into each tracked table.

    ``state`` holds other tables to start from than those of the folder. With ``stain_orders`` in it the
    run continues earlier ones: it works on the orders in ``changed`` and those that have no link yet.
    Otherwise it works on the orders polled since their slides were last synced, so that a second
    run over the same feed changes nothing.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None, job: str,
                 cursor: dt.datetime | str = CURSOR, as_of: dt.datetime | str | None = None,
                 site: str = matching.DEFAULT_SITE, feed: DataFrame | None = None,
                 state: dict[str, DataFrame] | None = None, changed: DataFrame | None = None):
        self.t = LabTables(spark, data_dir)
        self.out = OutputFolder(spark, job, out_dir)
        self.cursor = cursor
        self.as_of = as_of or cursor
        self.site = site
        self.feed = feed if feed is not None else self.t.lis_orders
        state = state or {}
        self.orders0 = state.get("stain_orders")
        self.changed = changed
        self.blocks0 = state.get("tracked_blocks", self.t.tracked_blocks)
        self.slides0 = state.get("tracked_slides", self.t.tracked_slides)
        self.lis_blocks = state.get("lis_blocks", self.t.lis_blocks)
        self._cache: dict[str, DataFrame] = {}

    def _once(self, name: str, build, store: bool = False) -> DataFrame:
        """Build a step once, and store it if several later steps read it."""
        if name not in self._cache:
            df = build()
            self._cache[name] = self.out.table(name, df) if store else df
        return self._cache[name]

    def all_orders(self) -> DataFrame:
        """The order table of the feed, with ``due`` on the orders this run works on."""
        def build():
            state = orders.order_state(self.feed, self.cursor)
            if self.orders0 is None:
                return orders.mark_due(state, self.slides0)
            state = orders.carry_links(state, self.orders0)
            changed = self.changed.select(*orders.ORDER_KEY).distinct().withColumn("_changed", F.lit(True))
            return state.join(changed, orders.ORDER_KEY, "left").withColumn(
                "due", F.col("_changed").isNotNull() | F.col("order_link").isNull()).drop("_changed")
        return self._once("orders_synced", build, store=True)

    def orders(self) -> DataFrame:
        """The orders this run works on."""
        return self._once("orders_due", lambda: self.all_orders().filter("due").drop("due"))

    def sync_log(self) -> DataFrame:
        """The polls of this run; those that the log lacks are appended to it."""
        return self._once("sync_runs", lambda: self.out.append(
            "sync_runs", orders.sync_run_log(self.feed, self.cursor), "sync_id"))

    def expanded(self) -> DataFrame:
        return self._once("expanded_slides",
                          lambda: matching.expand_slides(self.orders(), self.blocks0, self.site), store=True)

    def upserted(self) -> DataFrame:
        return self._once("slides_upserted", lambda: matching.upsert_slides(
            self.slides0, self.expanded(), "order build", self.as_of))

    def _after(self, *later: tuple[DataFrame, str]) -> DataFrame:
        """The slide table after the build pass and ``later`` ones."""
        statuses = matching.order_statuses(self.orders(), self.t.lab_codes, self.t.lab_staff)
        return matching.sync_slides(
            self.slides0, [(self.expanded(), "order build"), *later], self.as_of,
            lambda slides: matching.cascade_listed_status(slides, self.as_of),
            matching.slide_statuses(self.slides0, self.expanded(), statuses))

    def built(self) -> DataFrame:
        return self._once("slides_built", self._after)

    def orphans(self) -> DataFrame:
        return self._once("orphans", lambda: matching.orphaned_orders(
            self.orders(), self.slides0, self.expanded(), self.blocks0, self.cursor))

    def labelled(self) -> DataFrame:
        return self._once("orphan_labels", lambda: matching.resolve_block_labels(
            self.orphans(), self.lis_blocks), store=True)

    def orphan_slides(self) -> DataFrame:
        return self._once("orphan_slides", lambda: matching.expand_orphan_slides(
            self.labelled(), self.orders(), self.blocks0, self.site))

    def recovered(self) -> DataFrame:
        return self._once("slides_recovered", lambda: self._after((self.orphan_slides(), "orphan recovery")))

    def unmatched(self) -> DataFrame:
        return self._once("unmatched_orders", lambda: matching.unmatched_orders(
            self.orders(), self.lis_blocks, self.blocks0))

    def details(self) -> DataFrame:
        return self._once("source_block_details", lambda: matching.source_block_details(
            self.unmatched(), self.lis_blocks))

    def blocks_added(self) -> DataFrame:
        """Blocks that orders name and the tracking side has never seen."""
        return self._once("blocks_added", lambda: matching.unengraved_blocks(
            self.blocks0, self.details(), self.as_of), store=True)

    def backfill_slides(self) -> DataFrame:
        return self._once("backfill_slides", lambda: matching.expand_slides(
            self.orders(), self.blocks_added(), self.site, repeats=True))

    def slides_final(self) -> DataFrame:
        return self._once("slides_backfilled", lambda: self._after(
            (self.orphan_slides(), "orphan recovery"), (self.backfill_slides(), "unengraved back-fill")))

    def linked(self, slides: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
        """The order table, linked by block instance to the given slides."""
        return matching.link_orders_by_instance(
            self.all_orders().drop("due"), slides, self.blocks0 if blocks is None else blocks)

    def relinked(self, slides: DataFrame, blocks: DataFrame) -> DataFrame:
        """The order table, linked by block instance and then by block designator."""
        labelled = matching.attach_block_labels(self.linked(slides, blocks), self.labelled())
        return matching.link_orders_by_label(labelled, slides, blocks, self.cursor)

    def blocks_final(self) -> DataFrame:
        return self.blocks0.unionByName(self.blocks_added())

    def orders_final(self, slides: DataFrame, blocks: DataFrame) -> DataFrame:
        """The order table after all passes: an order whose slides have a link has it too."""
        return matching.link_orders(self.all_orders().drop("due"), slides, blocks, self.labelled(), self.cursor)

    def write_all(self) -> DataFrame:
        """Store the block, slide and order tables and the log, each once; returns the slide table."""
        self.sync_log()
        blocks = self.out.table("tracked_blocks", self.blocks_final())
        slides = self.out.table("tracked_slides", self.slides_final())
        self.out.table("stain_orders", self.orders_final(slides, blocks))
        return slides


def changed_orders(spark: SparkSession, data_dir: str, cursor=CURSOR, limit: int | None = None) -> DataFrame:
    """Feed rows changed after the cursor, optionally capped without splitting ties."""
    return orders.changed_orders(LabTables(spark, data_dir).lis_orders, cursor, limit)


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed rows with real NULLs, trimmed text and block 0 for "no block"."""
    return orders.normalize_orders(LabTables(spark, data_dir).lis_orders)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status periods of every order in the feed, which the synced order table overwrites."""
    t = LabTables(spark, data_dir)
    return orders.status_history(t.lis_orders, t.codes("stain_status"))


def order_state_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None, cursor=CURSOR) -> DataFrame:
    """The synced stain-order table built from the feed after the cursor."""
    state = orders.order_state(LabTables(spark, data_dir).lis_orders, cursor)
    return OutputFolder(spark, "order_state_upsert", out_dir).table("stain_orders", state).select(*orders.ORDER_STATE_COLS)


def sync_run_log(spark: SparkSession, data_dir: str, out_dir: str | None = None, cursor=CURSOR) -> DataFrame:
    """One log row per non-empty poll of the feed."""
    return SyncRun(spark, data_dir, out_dir, "sync_run_log", cursor).sync_log()


def expand_slides(spark: SparkSession, data_dir: str, site: str = matching.DEFAULT_SITE) -> DataFrame:
    """Numbered slides of synced orders matching a tracked block by instance."""
    t = LabTables(spark, data_dir)
    return matching.expand_slides(orders.order_state(t.lis_orders, CURSOR), t.tracked_blocks, site).select(
        *matching.EXPANDED_COLS
    )


def upsert_slides(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The slide table with newly expanded slides merged in."""
    run = SyncRun(spark, data_dir, out_dir, "upsert_slides")
    slides = run.out.table("tracked_slides", run.upserted())
    return slides.select("slide_id", "block_id", "order_link", "block_inst", "slide_count", "stain_id",
                         "stain_label", "printed", "times_printed", "distribution_id", "status_code",
                         "times_updated")


def link_orders_by_instance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders linked to the slides made for their block instance."""
    run = SyncRun(spark, data_dir, out_dir, "link_orders_by_instance")
    linked = run.out.table("stain_orders", run.linked(run.upserted()))
    return linked.select("specimen_id", "part_inst", "stain_inst", "block_inst", "order_link",
                         F.col("order_link").isNotNull().alias("linked"))


def cascade_order_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tracked slides after taking their orders' LIS status and print flag."""
    run = SyncRun(spark, data_dir, out_dir, "cascade_order_status")
    slides = run.out.table("tracked_slides", matching.cascade_order_status(
        run.slides0, run.orders(), run.t.lab_codes, run.t.lab_staff, run.as_of))
    return slides.select("slide_id", "status", "to_print", "times_printed")


def build_slides(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normal matching pass: expand, upsert, link by instance, cascade status."""
    run = SyncRun(spark, data_dir, out_dir, "build_slides")
    slides = run.out.table("tracked_slides", run.built())
    run.out.table("stain_orders", run.linked(slides))
    return slides.select("slide_id", "block_id", "order_link", "block_inst", "slide_count", "status", "to_print",
                         "times_printed", "times_updated")


def orphaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlinked synced orders whose case part still has tracked blocks."""
    return SyncRun(spark, data_dir, None, "orphaned_orders").orphans()


def resolve_block_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphaned orders with their LIS block designator."""
    return SyncRun(spark, data_dir, None, "resolve_block_labels").labelled()


def expand_orphan_slides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slides of orphaned orders matched to tracked blocks by designator."""
    return SyncRun(spark, data_dir, None, "expand_orphan_slides").orphan_slides().select(
        "slide_id", "block_id", "order_link", "specimen_id", "part_inst", "block_inst", "stain_inst",
        "slide_inst", "slide_count", "stain_id", "site",
    )


def recover_orphans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orphan pass after the build pass: the slide table with orphan slides merged in."""
    run = SyncRun(spark, data_dir, out_dir, "recover_orphans")
    slides = run.out.table("tracked_slides", run.recovered())
    run.out.table("stain_orders", run.relinked(slides, run.blocks0))
    return slides.select("slide_id", "block_id", "order_link", "block_inst", "slide_count", "times_updated")


def link_orders_by_label(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders still unlinked after the build pass, linked by block designator."""
    run = SyncRun(spark, data_dir, out_dir, "link_orders_by_label")
    linked = run.out.table("stain_orders", run.relinked(run.recovered(), run.blocks0))
    return linked.select("specimen_id", "part_inst", "stain_inst", "block_label", "order_link",
                         F.col("order_link").isNotNull().alias("linked"))


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders naming a block the tracking side has never seen."""
    return SyncRun(spark, data_dir, None, "unmatched_orders").unmatched()


def source_block_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """LIS details of the blocks unmatched orders need."""
    return SyncRun(spark, data_dir, None, "source_block_details").details()


def _blocks_marked(run: SyncRun) -> DataFrame:
    """The block table after a run, with ``added`` true on the blocks it added."""
    return run.blocks0.withColumn("added", F.lit(False)).unionByName(run.blocks_added().withColumn("added", F.lit(True)))


def insert_unengraved_blocks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The block table with never-engraved LIS blocks added."""
    run = SyncRun(spark, data_dir, out_dir, "insert_unengraved_blocks")
    run.out.table("tracked_blocks", run.blocks0.unionByName(run.blocks_added()))
    return _blocks_marked(run).select("block_id", "specimen_id", "part_inst", "block_inst", "block_label", "patient",
                         "times_engraved", "status", "embedded", "any_printed", "added")


def backfill_unengraved(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Back-fill pass: add unengraved blocks, expand and upsert their slides, link by label."""
    run = SyncRun(spark, data_dir, out_dir, "backfill_unengraved")
    run.write_all()
    return _blocks_marked(run).select("block_id", "specimen_id", "part_inst", "block_inst", "block_label",
                                      "times_engraved", "added")


def order_sync(spark: SparkSession, data_dir: str, out_dir: str | None = None, cursor=CURSOR) -> DataFrame:
    """Whole order sync run; returns the slide table after all three matching passes."""
    run = SyncRun(spark, data_dir, out_dir, "order_sync", cursor)
    return run.write_all().select(*SYNC_SLIDE_COLS)


def order_slide_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every synced order with the slides it wants and has after a sync, and what is wrong with them."""
    run = SyncRun(spark, data_dir, out_dir, "order_slide_audit")
    held = run.write_all().groupBy(*orders.ORDER_KEY).agg(F.count("*").alias("held"))
    finding = (
        F.when(F.col("block_inst") == 0, "no block").when(F.col("held") < F.col("wanted"), "missing")
        .when(F.col("held") > F.col("wanted"), "surplus").otherwise("complete")
    )
    return (
        run.all_orders().join(held, orders.ORDER_KEY, "left")
        .withColumn("wanted", F.greatest(F.coalesce("slide_count", F.lit(0)), F.lit(0)))
        .withColumn("held", F.coalesce("held", F.lit(0)))
        .select(*orders.ORDER_KEY, "wanted", "held", finding.alias("finding"))
    )


# Engraving ingest.

VALIDATION_COLS = ["seq", "file_name", "block_id", "engraved_stamp", "engraved_at", "valid", "reason"]


def engraver_feed_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Engraver records with the parsed stamp, split into valid and quarantined."""
    t = LabTables(spark, data_dir)
    out = OutputFolder(spark, "engraver_feed_validation", out_dir)
    checked = out.table("engravings_checked", engraving.validate_engravings(t.engraver_feed))
    out.table("engravings_quarantined", checked.filter(~F.col("valid")))
    return checked.select(*VALIDATION_COLS)


def ingest_engravings(blocks: DataFrame, slides: DataFrame, feed: DataFrame,
                      out: OutputFolder) -> tuple[DataFrame, DataFrame]:
    """Apply engraver records to blocks and cancel slides of superseded block instances.

    Invalid records go to the quarantine table. Returns the stored block table and the slide
    table (with ``cancelled``), which is left to the caller to store.
    """
    # Copies of a record are dropped after the check, so that only the invalid ones are shuffled for the quarantine.
    checked = engraving.check_engravings(feed)
    valid = checked.filter(F.col("valid"))
    out.table("engravings_quarantined", distinct_events(checked.filter(~F.col("valid"))))
    blocks_next = out.table("tracked_blocks", engraving.upsert_engraved_blocks(blocks, distinct_events(valid)).drop("touched"))
    updated = blocks_next.select("block_id", "block_inst").join(valid.select("block_id"), "block_id", "left_semi")
    return blocks_next, bench.cancel_superseded_slides(slides, updated)


def upsert_engraved_blocks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tracked blocks after applying valid engraver records."""
    t = LabTables(spark, data_dir)
    out = OutputFolder(spark, "upsert_engraved_blocks", out_dir)
    checked = engraving.validate_engravings(t.engraver_feed)
    blocks = out.table("tracked_blocks",
                       engraving.upsert_engraved_blocks(t.tracked_blocks, checked.filter(F.col("valid"))))
    return blocks.select("block_id", "block_inst", "hopper_id", "workstation", "engraved_by", "engraved_at",
                         "times_engraved", "note")


def engraving_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     tables: LabTables | None = None) -> DataFrame:
    """Whole engraving job: validate, upsert blocks, cancel superseded slides, store both."""
    t = tables or LabTables(spark, data_dir)
    out = OutputFolder(spark, "engraving_ingest", out_dir)
    blocks, slides = ingest_engravings(t.tracked_blocks, t.tracked_slides, t.engraver_feed, out)
    out.table("tracked_slides", slides.drop("cancelled"))
    return blocks.select("block_id", "specimen_id", "part_inst", "block_inst", "block_label", "hopper_id",
                         "workstation", "engraved_at", "times_engraved", "status", "embedded", "any_printed")


def cancel_superseded_slides(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Slides after re-engraved blocks cancel those made for another block instance."""
    t = LabTables(spark, data_dir)
    out = OutputFolder(spark, "cancel_superseded_slides", out_dir)
    _, slides = ingest_engravings(t.tracked_blocks, t.tracked_slides, t.engraver_feed, out)
    slides = out.table("tracked_slides_checked", slides)
    out.table("tracked_slides", slides.drop("cancelled"))
    return slides.select("slide_id", "block_id", "block_inst", "status", "to_print", "cancelled")


# DuckDB statements of the feed and matching results (cursor 2026-02-16 19:00:00), for cross-checking.

_FEED = "(SELECT DISTINCT * FROM lis_orders WHERE status_date > TIMESTAMP '2026-02-16 19:00:00')"

CHANGED_ORDERS_SQL = f"""
SELECT specimen_id, part_inst, stain_inst, stain_id, block_inst, slide_count, status_id, status_date, polled_at
FROM {_FEED}
"""

# Rows of one order with equal poll time and status date are ordered by the other feed
# columns in table order (NULL lowest), so first and last rows are well defined.
_TIE_COLS = ["stain_id", "block_inst", "ordered_at", "ordered_by", "slide_count", "status_id", "status_by",
             "stain_label", "department_id", "log_comment", "requestclass_id", "sequence", "engraver_label_type_id",
             "outside_block_id", "who_ordered", "status_comment", "unstain_used"]
_FIRST_ORDER = ", ".join(["polled_at", "status_date"] + [f"{c} NULLS FIRST" for c in _TIE_COLS])
_LAST_ORDER = ", ".join(["polled_at DESC", "status_date DESC"] + [f"{c} DESC NULLS LAST" for c in _TIE_COLS])

ORDER_STATE_UPSERT_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY specimen_id, part_inst, stain_inst ORDER BY {_FIRST_ORDER})
              AS rn_first,
            row_number() OVER (PARTITION BY specimen_id, part_inst, stain_inst ORDER BY {_LAST_ORDER}) AS rn_last,
            min(polled_at) OVER (PARTITION BY specimen_id, part_inst, stain_inst) AS first_synced_at,
            max(polled_at) OVER (PARTITION BY specimen_id, part_inst, stain_inst) AS last_synced_at,
            count(*) OVER (PARTITION BY specimen_id, part_inst, stain_inst) AS n
  FROM {_FEED}
)
SELECT l.specimen_id, l.part_inst, l.stain_inst, f.stain_id, coalesce(f.block_inst, 0) AS block_inst,
       l.status_id, l.status_date, l.slide_count, l.stain_label, l.department_id, l.ordered_by, l.ordered_at,
       l.first_synced_at, l.last_synced_at, CAST(l.n AS INTEGER) AS times_updated,
       CAST(NULL AS VARCHAR) AS order_link, CAST(NULL AS VARCHAR) AS block_label
FROM r l JOIN r f ON f.specimen_id = l.specimen_id AND f.part_inst = l.part_inst AND f.stain_inst = l.stain_inst
WHERE l.rn_last = 1 AND f.rn_first = 1
"""

SYNC_RUN_LOG_SQL = f"""
SELECT CAST(epoch(time_bucket(INTERVAL 5 MINUTE, polled_at)) // 300 AS BIGINT) AS sync_id,
       time_bucket(INTERVAL 5 MINUTE, polled_at) AS synced_at, 'Success' AS status,
       max(status_date) AS latest_status_date, count(*) AS row_count
FROM {_FEED} GROUP BY 1, 2
"""

_ORDERS = f"({ORDER_STATE_UPSERT_SQL})"

EXPAND_SLIDES_SQL = f"""
WITH m AS (
  SELECT b.block_id, b.accession_id || '_' || b.part_label || '_' || b.block_label || '.' || o.stain_inst
           AS order_link,
         o.specimen_id, o.part_inst, o.block_inst, o.stain_inst, o.slide_count, o.stain_id, o.stain_label
  FROM {_ORDERS} o JOIN tracked_blocks b
    ON b.specimen_id = o.specimen_id AND b.part_inst = o.part_inst AND b.block_inst = o.block_inst
  WHERE o.block_inst <> 0 AND o.slide_count >= 1
)
SELECT 'HSLD' || order_link || '.' || i AS slide_id, block_id, order_link, specimen_id, part_inst, block_inst,
       stain_inst, CAST(i AS INTEGER) AS slide_inst, slide_count, stain_id, stain_label, 'HISTO-MAIN' AS site
FROM m, range(1, slide_count + 1) t(i)
"""

UNMATCHED_ORDERS_SQL = f"""
SELECT o.specimen_id, o.part_inst, o.block_inst FROM {_ORDERS} o
WHERE o.block_inst <> 0
  AND NOT EXISTS (SELECT 1 FROM tracked_blocks b WHERE b.specimen_id = o.specimen_id
                  AND b.part_inst = o.part_inst AND b.block_inst = o.block_inst)
  AND NOT EXISTS (SELECT 1 FROM tracked_blocks b JOIN lis_blocks l
                    ON l.specimen_id = b.specimen_id AND l.part_inst = b.part_inst AND l.block_label = b.block_label
                  WHERE l.specimen_id = o.specimen_id AND l.part_inst = o.part_inst AND l.block_inst = o.block_inst)
"""

SOURCE_BLOCK_DETAILS_SQL = f"""
SELECT 'HBLK' || l.accession_id || '_' || l.part_label || '_' || l.block_label AS block_id, l.specimen_id,
       l.accession_id, l.specimen_year, l.specimen_number, l.part_inst, l.block_inst, l.part_label, l.block_label,
       CASE WHEN l.patient_id IS NULL THEN NULL ELSE coalesce(l.last_name, '') || ',' || coalesce(l.first_name, '')
            || ' ' || coalesce(l.middle_name, '') END AS patient,
       l.part_type, l.part_description, l.received_at, l.department_id, l.pieces
FROM (SELECT DISTINCT * FROM ({UNMATCHED_ORDERS_SQL})) k
JOIN (SELECT DISTINCT * FROM lis_blocks) l
  ON l.specimen_id = k.specimen_id AND l.part_inst = k.part_inst AND l.block_inst = k.block_inst
"""

ORPHANED_ORDERS_SQL = f"""
SELECT DISTINCT o.specimen_id, o.part_inst, o.block_inst, o.stain_inst FROM {_ORDERS} o
WHERE o.block_inst <> 0 AND o.status_date > TIMESTAMP '2026-02-16 19:00:00'
  AND NOT EXISTS (SELECT 1 FROM tracked_slides s WHERE s.specimen_id = o.specimen_id AND s.part_inst = o.part_inst
                  AND s.block_inst = o.block_inst AND s.stain_inst = o.stain_inst)
  AND NOT EXISTS (SELECT 1 FROM ({EXPAND_SLIDES_SQL}) e WHERE e.specimen_id = o.specimen_id
                  AND e.part_inst = o.part_inst AND e.block_inst = o.block_inst AND e.stain_inst = o.stain_inst)
  AND EXISTS (SELECT 1 FROM tracked_blocks b WHERE b.specimen_id = o.specimen_id AND b.part_inst = o.part_inst)
"""

RESOLVE_BLOCK_LABELS_SQL = f"""
SELECT o.*, (SELECT min(l.block_label) FROM lis_blocks l WHERE l.specimen_id = o.specimen_id
             AND l.part_inst = o.part_inst AND l.block_inst = o.block_inst) AS block_label
FROM ({ORPHANED_ORDERS_SQL}) o
"""

ENGRAVER_FEED_VALIDATION_SQL = """
WITH d AS (
  SELECT DISTINCT seq, file_name, block_id, engraved_stamp, specimen_id, part_inst, block_inst FROM engraver_feed
), p AS (
  SELECT *, CASE WHEN regexp_full_match(engraved_stamp, '[0-9]{14}')
                 THEN try_strptime(engraved_stamp, '%Y%m%d%H%M%S') END AS ts FROM d
), q AS (
  SELECT *, CASE WHEN strftime(ts, '%Y%m%d%H%M%S') = engraved_stamp THEN ts END AS engraved_at FROM p
)
SELECT seq, file_name, block_id, engraved_stamp, engraved_at,
       CASE WHEN engraved_at IS NULL THEN 'bad_stamp' WHEN block_id IS NULL THEN 'no_block_id'
            WHEN specimen_id IS NULL THEN 'no_specimen'
            WHEN part_inst IS NULL OR block_inst IS NULL THEN 'no_instance' END IS NULL AS valid,
       CASE WHEN engraved_at IS NULL THEN 'bad_stamp' WHEN block_id IS NULL THEN 'no_block_id'
            WHEN specimen_id IS NULL THEN 'no_specimen'
            WHEN part_inst IS NULL OR block_inst IS NULL THEN 'no_instance' END AS reason
FROM q
"""

ORDER_STATUS_HISTORY_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY specimen_id, part_inst, stain_inst, status_date
                                 ORDER BY polled_at DESC, status_id DESC) AS place
    FROM lis_orders
), changes AS (
    SELECT *, lag(status_id) OVER (PARTITION BY specimen_id, part_inst, stain_inst ORDER BY status_date) AS before
    FROM ranked WHERE place = 1
), names AS (SELECT DISTINCT code, name FROM lab_codes WHERE code_set = 'stain_status')
SELECT specimen_id, part_inst, stain_inst,
       CAST(row_number() OVER w AS INTEGER) AS period, status_id, name AS status, status_date AS from_at,
       lead(status_date) OVER w AS until_at
FROM changes LEFT JOIN names ON code = status_id
WHERE before IS DISTINCT FROM status_id
WINDOW w AS (PARTITION BY specimen_id, part_inst, stain_inst ORDER BY status_date)
"""
