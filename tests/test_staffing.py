"""Staffing reports against their SQL, on clean and on odd rows."""

import pytest

from labflow.plans import staffing
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["action_log_daily", "embed_to_cut_latency", "slides_awaiting_tray", "order_turnaround"])
def test_report_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    job = getattr(staffing, name)
    assert_same_rows(job(spark, data_dir), getattr(staffing, f"{name.upper()}_SQL"), data_dir, name == "slides_awaiting_tray")
