"""Merges into the slide, block and order tables, with invented rows and their expected outcome written out."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from labflow.operators import  matching, orders
from labflow.schemas import TABLES

NOON = dt.datetime(2026, 3, 9, 12)
ORDERS = ("specimen_id string, part_inst int, block_inst int, stain_inst int, block_label string, order_link string, "
          "last_synced_at timestamp_ntz, status_id string, status_by string")


@pytest.fixture
def table(spark):
    def build(name, *rows):
        schema = TABLES[name]
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
    return build


def picked(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_upsert_keeps_print_and_tray_state(spark, table):
    slides = table("tracked_slides",
                   dict(slide_id="s1", stain_id="HE", slide_count=1, printed=True, to_print=False, times_printed=2, distribution_id=7),
                   dict(slide_id="s2", stain_id="PAS", slide_count=2, times_updated=4))
    new = table("tracked_slides", dict(slide_id="s1", stain_id="GMS", slide_count=3), dict(slide_id="s3", stain_id="HE", slide_count=1))
    got = matching.upsert_slides(slides, new.select(*matching.EXPANDED_COLS), "sync", NOON)
    assert picked(got, "slide_id", "stain_id", "slide_count", "printed", "to_print", "times_printed", "distribution_id", "times_updated") == {
        "s1": ("GMS", 3, True, False, 2, 7, 1),
        "s2": ("PAS", 2, None, None, None, None, 4),
        "s3": ("HE", 1, False, False, 0, None, 0)}


def test_orders_link_through_the_keys_of_the_slides_block(spark, table):
    blocks = table("tracked_blocks", dict(block_id="b1", specimen_id="c1", part_inst=1, block_inst=5, block_label="A"))
    # The slides still carry the instance and designator that their block had before.
    slides = table("tracked_slides",
                   dict(slide_id="s2", block_id="b1", specimen_id="c1", part_inst=1, block_inst=4, block_label="Z", stain_inst=1, order_link="k2"),
                   dict(slide_id="s1", block_id="b1", specimen_id="c1", part_inst=1, block_inst=4, block_label="Z", stain_inst=1, order_link="k1"),
                   dict(slide_id="s3", block_id=None, specimen_id="c1", part_inst=1, block_inst=9, stain_inst=1, order_link="k3"))
    orders = spark.createDataFrame([
        ("c1", 1, 5, 1, None, None, NOON, "1", None), ("c1", 1, 4, 1, None, None, NOON, "2", None),
        ("c1", 1, 5, 1, None, "own", NOON, "3", None), ("c1", 1, 9, 1, "A", None, NOON, "4", None),
        ("c1", 1, 8, 1, "Z", None, NOON, "5", None), ("c1", 1, 8, 1, "A", None, dt.datetime(2026, 3, 1), "6", None)], ORDERS)
    by_instance = matching.link_orders_by_instance(orders, slides, blocks)
    assert picked(by_instance, "status_id", "order_link") == {
        "1": ("k1",), "2": (None,), "3": ("own",), "4": (None,), "5": (None,), "6": (None,)}
    by_label = matching.link_orders_by_label(orders, slides, blocks, dt.datetime(2026, 3, 5))
    assert picked(by_label, "status_id", "order_link") == {
        "1": (None,), "2": (None,), "3": ("own",), "4": ("k1",), "5": (None,), "6": (None,)}


def test_order_status_reaches_its_slides(spark, table):
    keys = dict(specimen_id="c1", part_inst=1, block_inst=1)
    slides = table("tracked_slides",
                   dict(slide_id="s1", **keys, stain_inst=1, status="Printed", to_print=False, times_printed=None),
                   dict(slide_id="s2", **keys, stain_inst=2, status="Ordered", to_print=True, times_printed=3),
                   dict(slide_id="s3", **keys, stain_inst=3, status="Ordered", to_print=True, times_printed=3))
    codes = table("lab_codes", dict(code_set="stain_status", code="r", name="Reprint", flag=True, num_value=1),
                  dict(code_set="other", code="q", name="No status"))
    staff = table("lab_staff", dict(person_id="p1", role="tech"))
    orders = spark.createDataFrame([
        ("c1", 1, 1, 1, None, None, NOON, "r", "p1"), ("c1", 1, 1, 2, None, None, NOON, "r", "stranger"),
        ("c1", 1, 1, 3, None, None, NOON, "q", "p1")], ORDERS)
    got = matching.cascade_order_status(slides, orders, codes, staff, NOON)
    assert picked(got, "slide_id", "status", "to_print", "times_printed") == {
        "s1": ("Reprint", True, 1), "s2": ("Ordered", True, 3), "s3": ("Ordered", True, 3)}


def test_blocks_never_engraved_leave_known_ones_alone(spark, table):
    blocks = table("tracked_blocks", dict(block_id="HBLKS26-1_A_1", block_inst=9, times_engraved=2))
    lis = table("lis_blocks", *(
        dict(specimen_id="c1", accession_id="S26-1", part_inst=1, part_label="A", block_inst=i, block_label=label)
        for i, label in [(1, "1"), (3, "2"), (2, "2")]))
    details = matching.source_block_details(lis, lis)
    got = matching.unengraved_blocks(blocks, details, NOON)
    assert picked(got, "block_id", "block_inst", "times_engraved", "embedded") == {"HBLKS26-1_A_2": (2, 0, False)}


def test_order_feed_is_cleaned(table):
    row = dict(specimen_id=" c1\r\n", part_inst=1, stain_inst=1, stain_id="NULL", ordered_by="", status_id="he ", log_comment="a null")
    feed = table("lis_orders", row, row, row | dict(block_inst=4, slide_count=2, stain_id=" Null "))
    cols = ("specimen_id", "stain_id", "block_inst", "slide_count", "ordered_by", "status_id", "log_comment")
    got = sorted(tuple(r[c] for c in cols) for r in orders.normalize_orders(feed).collect())
    assert got == [("c1", None, 0, None, None, "he", "a null"), ("c1", None, 4, 2, None, "he", "a null")]


def test_orphans_take_the_instance_of_the_block_with_their_label(spark, table):
    blocks = table("tracked_blocks", dict(block_id="b1", accession_id="S1", specimen_id="c1", part_inst=1, block_inst=5, part_label="A", block_label="2"),
                   dict(block_id="b2", accession_id="S1", specimen_id="c1", part_inst=2, block_inst=6, part_label="B", block_label="2"))
    known = table("lis_orders", *[dict(specimen_id="c1", part_inst=1, stain_inst=i, slide_count=n, stain_id="HE")
                                  for i, n in [(1, 2), (2, 0), (3, None), (4, 1), (5, 1)]]).withColumn("last_synced_at", F.lit(NOON))
    labelled = spark.createDataFrame([("c1", 1, 9, 1, "2"), ("c1", 1, 9, 2, "2"), ("c1", 1, 9, 3, "2"), ("c1", 1, 9, 4, "3"), ("c1", 1, 9, 5, None)],
                                     "specimen_id string, part_inst int, block_inst int, stain_inst int, block_label string")
    got = matching.expand_orphan_slides(labelled, known, blocks)
    assert picked(got, "slide_id", "block_id", "order_link", "block_inst", "slide_inst", "slide_count", "site") == {
        f"HSLDS1_A_2.1.{i}": ("b1", "S1_A_2.1", 5, i, 2, "HISTO-MAIN") for i in (1, 2)}


def test_passes_over_slides_join_them_once(spark, table, capsys):
    """Invented slides: old and new ones, met by one pass, by several or by none, give what upserts in turn give."""
    slides = table("tracked_slides", *({"slide_id": i, "block_id": "old", "stain_id": "HE", "times_updated": n, "audit": "made"}
                                       for i, n in (("a", 3), ("b", None), ("c", 1))))
    new = lambda block, *ids: spark.createDataFrame([(i, block, f"L{i}") for i in ids], "slide_id string, block_id string, order_link string")
    passes = [(new("one", "a", "d", None), "build"), (new("two", "a", "d", "e"), "recovery"), (new("three", "b", "e", "f", None), "back-fill")]
    printed = lambda df: df.withColumn("status", F.when(F.col("_exists") if "_exists" in df.columns else F.lit(True), F.lit("Seen")))
    want = slides
    for i, (rows, origin) in enumerate(passes):
        want = matching.upsert_slides(want, rows, origin, NOON)
        want = printed(want) if i == 0 else want
    found = matching.sync_slides(slides, passes, NOON, printed)
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
    assert picked(found, "slide_id", "block_id", "times_updated", "status") == {
        "a": ("two", 5, "Seen"), "b": ("three", 1, "Seen"), "c": ("old", 1, "Seen"), "d": ("two", 1, "Seen"), "e": ("three", 1, None),
        "f": ("three", 0, None), None: ("three", 1, "Seen")}
    capsys.readouterr()
    matching.sync_slides(slides, passes, NOON, printed).explain()
    assert capsys.readouterr().out.count("FullOuter") == 1


def test_order_feed_is_shuffled_once(table, capsys):
    """Invented polls, one of them landed twice."""
    poll = {"specimen_id": "s", "part_inst": 1, "stain_inst": 1, "status_date": NOON, "polled_at": NOON}
    state = orders.order_state(table("lis_orders", poll, poll, poll | {"slide_count": 2}), "2026-01-01 00:00:00")
    assert picked(state, "specimen_id", "times_updated") == {"s": (2,)}
    capsys.readouterr()
    orders.order_state(table("lis_orders", poll), "2026-01-01 00:00:00").explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_statuses_reach_slides_without_a_shuffle_of_their_own(spark, table, capsys):
    """Invented slides: one kept, one whose block instance a sync changes, one new, and one of another instance."""
    keys = {"specimen_id": "c", "part_inst": 1}
    slides = table("tracked_slides", *(keys | {"slide_id": s, "stain_inst": i, "block_inst": b, "times_printed": 1, "audit": "made"}
                                       for s, i, b in (("kept", 1, 5), ("moved", 2, 4), ("other", 3, 4))))
    new = table("tracked_slides", *(keys | {"slide_id": s, "stain_inst": i, "block_inst": 5} for s, i in (("moved", 2), ("new", 4)))).select(
        *matching.EXPANDED_COLS)
    codes, staff = table("lab_codes", dict(code_set="stain_status", code="r", name="Reprint", flag=True, num_value=1)), table("lab_staff", dict(person_id="p"))
    known = spark.createDataFrame([("c", 1, 5, i, None, None, NOON, "r", "p") for i in (1, 2, 3, 4)], ORDERS)
    want = matching.cascade_order_status(matching.upsert_slides(slides, new, "build", NOON), known, codes, staff, NOON)
    found = matching.sync_slides(slides, [(new, "build")], NOON, lambda s: matching.cascade_listed_status(s, NOON),
                                 matching.slide_statuses(slides, new, matching.order_statuses(known, codes, staff)))
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
    assert picked(found, "slide_id", "status", "times_printed") == {
        "kept": ("Reprint", 2), "moved": ("Reprint", 2), "other": (None, 1), "new": ("Reprint", 1)}
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "FullOuter" in plan and "LeftOuter" not in plan


def test_orders_meet_all_their_links_in_one_join(spark, table, capsys):
    """Invented orders that find a link by block instance, by designator, by their own slides, or not at all."""
    blocks = table("tracked_blocks", dict(block_id="b1", specimen_id="c", part_inst=1, block_inst=5, block_label="A"),
                   dict(block_id="b2", specimen_id="d", part_inst=1, block_inst=6, block_label="B"))
    slides = table("tracked_slides", *(dict(slide_id=link, order_link=link, block_id=b, specimen_id="c", part_inst=1, stain_inst=i)
                                       for link, b, i in (("k2", "b1", 1), ("k1", "b1", 1), ("k3", "b1", 2), ("a0", "gone", 2), ("k4", "gone", 3), ("k5", "b2", 4))))
    known = spark.createDataFrame([
        ("c", 1, 5, 1, None, None, NOON, "instance", None), ("c", 1, 9, 2, None, None, NOON, "label", None),
        ("c", 1, 9, 3, None, None, NOON, "own", None), ("d", 1, 6, 4, None, None, NOON, "block's case", None),
        ("d", 1, 7, 4, None, None, NOON, "none", None), ("c", 1, 5, 5, None, "set", NOON, "kept", None)], ORDERS)
    labelled = spark.createDataFrame([("c", 1, 9, 2, "A")], "specimen_id string, part_inst int, block_inst int, stain_inst int, block_label string")
    found = matching.link_orders(known, slides, blocks, labelled, "2026-01-01 00:00:00")
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("Join ") == 3
    assert picked(found, "status_id", "order_link", "block_label") == {
        "instance": ("k1", None), "label": ("k3", "A"), "own": ("k4", None), "block's case": ("k5", None), "none": (None, None), "kept": ("set", None)}
