import datetime as dt

import pytest

from labflow.operators import orders
from labflow.plans import sync
from labflow.schemas import LIS_ORDERS
from tests.helpers import assert_same_rows

JOBS = ["changed_orders", "order_state_upsert", "sync_run_log", "expand_slides", "unmatched_orders",
        "source_block_details", "orphaned_orders", "resolve_block_labels", "engraver_feed_validation",
        "order_status_history"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sync_job_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(sync, name)(spark, data_dir), getattr(sync, f"{name.upper()}_SQL"), data_dir)


def test_status_periods_of_one_order(spark):
    """Invented polls: a late row, a status that returns, and two rows for one moment."""
    day = lambda d: dt.datetime(2026, 3, d)
    rows = [("3", day(5), day(5)), ("1", day(1), day(1)), ("2", day(3), day(9)), ("1", day(2), day(2)), ("1", day(6), day(6)),
            ("9", day(6), day(5)), ("1", day(1), day(1))]
    feed = spark.createDataFrame([("c", 1, 1, *r) for r in rows], "specimen_id string, part_inst int, stain_inst int, "
                                 "status_id string, status_date timestamp_ntz, polled_at timestamp_ntz")
    names = spark.createDataFrame([("1", "Ordered"), ("2", "Cut")], "code string, name string")
    got = orders.status_history(feed, names).orderBy("period").collect()
    assert [tuple(r)[3:] for r in got] == [
        (1, "1", "Ordered", day(1), day(3)), (2, "2", "Cut", day(3), day(5)), (3, "3", None, day(5), day(6)), (4, "1", "Ordered", day(6), None)]


def test_sync_log_counts_distinct_rows_without_shuffling_them(spark):
    """Made-up feed rows: one copy, and rows that differ only in which column holds a value."""
    base = {f.name: None for f in LIS_ORDERS} | {"specimen_id": "S1", "polled_at": dt.datetime(2026, 3, 2, 8, 1), "status_date": dt.datetime(2026, 3, 2, 8, 0)}
    rows = [base, base, base | {"stain_label": "x"}, base | {"log_comment": "x"}, base | {"specimen_id": None, "stain_id": "S1"}]
    log = orders.sync_run_log(spark.createDataFrame([tuple(r.values()) for r in rows], LIS_ORDERS), "2026-02-16 19:00:00")
    assert [r["row_count"] for r in log.collect()] == [4]
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "log_comment" in line]
