"""Each job with a DuckDB statement of its result is compared with it on two data folders."""

import pytest

from labflow.plans import casework, inquiry, throughput, trays
from tests.helpers import assert_same_rows

ORDERED = {"cuts_per_quarter_hour", "case_search", "tray_manifest"}

JOBS = [
    (throughput, "blocks_by_tech"),
    (throughput, "slides_by_tech"),
    (throughput, "block_cut_times"),
    (throughput, "block_cut_slots"),
    (throughput, "cuts_per_quarter_hour"),
    (throughput, "status_funnel"),
    (trays, "current_distributions"),
    (trays, "tray_counts"),
    (trays, "slides_per_case"),
    (trays, "tray_case_completeness"),
    (trays, "tray_manifest"),
    (inquiry, "slide_worklist"),
    (inquiry, "enriched_worklist"),
    (inquiry, "block_details"),
    (inquiry, "case_search"),
    (inquiry, "case_history"),
    (inquiry, "block_positions"),
    (inquiry, "compose_block_keys"),
    (inquiry, "engraver_routing"),
    (casework, "case_progress"),
    (casework, "prior_cases"),
    (casework, "tray_exceptions"),
    (casework, "lis_reconciliation"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, module, name, folder):
    data_dir = f"{data_root}/{folder}"
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same_rows(getattr(module, name)(spark, data_dir), sql, data_dir, ordered=name in ORDERED)
