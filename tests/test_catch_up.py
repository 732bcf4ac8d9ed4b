"""Jobs that chain others end where running those one by one does."""

import os
from collections import Counter

import duckdb
import pytest

from labflow.plans import  sync
from tests.helpers import spark_rows


def test_engravings_store_each_table_once(spark, data_root, tmp_path):
    sync.engraving_ingest(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert sorted(os.listdir(tmp_path)) == ["engravings_quarantined", "tracked_blocks", "tracked_slides"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_counts_each_orders_slides(spark, data_root, tmp_path, folder):
    rows = spark_rows(sync.order_slide_audit(spark, f"{data_root}/{folder}", str(tmp_path)))[1]
    want = duckdb.sql(f"""
        SELECT specimen_id, part_inst, stain_inst, greatest(coalesce(o.slide_count, 0), 0) AS wanted, count(s.specimen_id) AS held,
               CASE WHEN any_value(o.block_inst) = 0 THEN 'no block' WHEN held < wanted THEN 'missing'
                    WHEN held > wanted THEN 'surplus' ELSE 'complete' END
        FROM '{tmp_path}/stain_orders/*.parquet' o
        LEFT JOIN '{tmp_path}/tracked_slides/*.parquet' s USING (specimen_id, part_inst, stain_inst)
        GROUP BY 1, 2, 3, 4""").fetchall()
    assert Counter(rows) == Counter(want)
