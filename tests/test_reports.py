import pytest

from labflow.plans import reports
from tests.helpers import assert_same_rows

CASES = [
    ("run_matrix", reports.run_matrix, reports.RUN_MATRIX_SQL, True),
    ("distributed_slides", reports.distributed_slides, reports.DISTRIBUTED_SLIDES_SQL, False),
    ("blocks_by_location", reports.blocks_by_location, reports.BLOCKS_BY_LOCATION_SQL, False),
    ("distributed_blocks", reports.distributed_blocks, reports.DISTRIBUTED_BLOCKS_SQL, False),
    ("distributed_block_total", reports.distributed_block_total, reports.DISTRIBUTED_BLOCK_TOTAL_SQL, False),
    ("location_board", reports.location_board, reports.LOCATION_BOARD_SQL, True),
    ("run_calendar", reports.run_calendar, reports.RUN_CALENDAR_SQL, False),
    ("assign_runs", reports.assign_runs, reports.ASSIGN_RUNS_SQL, False),
    ("blocks_by_run", reports.blocks_by_run, reports.BLOCKS_BY_RUN_SQL, False),
    ("location_run_summary", reports.location_run_summary, reports.LOCATION_RUN_SUMMARY_SQL, False),
    ("run_series", reports.run_series, reports.RUN_SERIES_SQL, False),
    ("location_slide_details", reports.location_slide_details, reports.LOCATION_SLIDE_DETAILS_SQL, True),
    ("resolve_locations", reports.resolve_locations, reports.RESOLVE_LOCATIONS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, job, sql, ordered, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), sql, data_dir, ordered=ordered)
