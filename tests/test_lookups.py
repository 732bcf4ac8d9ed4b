"""Lookups and the dashboard tables, on clean and on odd rows."""

import duckdb
import pytest

from labflow.plans import dashboard, lookups, reports
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timeline_and_dashboard_match_sql(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(lookups.block_timeline(spark, data_dir), lookups.BLOCK_TIMELINE_SQL, data_dir)
    for _ in range(2):
        got = dashboard.dashboard_refresh(spark, data_dir, str(tmp_path))
        assert_same_rows(got, dashboard.DASHBOARD_REFRESH_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tray_lookup_counts_slides_and_cases(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    slides, fillings = (duckdb.sql(f"SELECT * FROM '{data_dir}/{name}.parquet'").df() for name in
                        ("tracked_slides", "tray_fillings"))
    rows = {r.tray: r for r in lookups.tray_lookup(spark, data_dir).collect()}
    codes = fillings["tray"].str.strip().str.upper()
    total = slides.groupby("accession_id").size()
    for tray, row in rows.items():
        ids = fillings["distribution_id"][codes == tray]
        if ids.empty:
            assert (row.distribution_id, row.slide_count, row.block_count, row.slides) == (None, 0, 0, [])
            continue
        held = slides[slides["distribution_id"] == ids.max()].sort_values("slide_id")
        here = held.groupby("accession_id").size()
        assert (row.distribution_id, row.slide_count, row.block_count) == (ids.max(), len(held), held["block_id"].nunique())
        want = [(s, here[c], total[c], total[c] - here[c]) if c in here.index else (s, None, None, None)
                for s, c in zip(held["slide_id"], held["accession_id"])]
        assert [tuple(s) for s in row.slides] == want
    some = sorted(rows)[:2]
    asked = lookups.tray_lookup(spark, data_dir, [f" {some[0].lower()}\r", some[1], "never seen"]).collect()
    assert {r.tray: r for r in asked if r.tray in rows} == {tray: rows[tray] for tray in some}
    assert len(asked) == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_pages_hold_the_reports_of_their_location(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    summary = {(r.location_id, r.run): tuple(r)[1:] for r in reports.location_run_summary(spark, data_dir).collect()}
    details = reports.location_slide_details(spark, data_dir).collect()
    pages = lookups.location_link_pages(spark, data_dir).collect()
    for page in pages:
        runs = [summary[page.location_id, run] for run in ("First", "Second", "Third", "Fourth", "Total")] if page.location_id else []
        assert [tuple(r) for r in page.runs] == runs
        assert [tuple(s) for s in page.slides] == [tuple(d)[1:] for d in details if page.location_id and d.location_id == page.location_id]
    assert len({p.url_hash for p in pages}) == len(pages) > 1
