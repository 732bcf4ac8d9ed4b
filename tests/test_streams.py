"""The file streams end in the same tables as the batch jobs, across batch splits and restarts.

Each test lands a table as several files in arrival order, runs the stream over the
first files only, lands the rest, and resumes from the checkpoint.
"""

import os
import shutil
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from labflow.streaming.engraving import engraving_stream
from labflow.streaming.sync import order_sync_stream
from labflow.streaming.throughput import cut_throughput_stream
from labflow.streaming.trays import location_board_stream, tray_sessions_stream
from tests.helpers import spark_rows


def land_in_parts(data_dir, table, order_col, parts, folder):
    """Split a table into ``parts`` files, ordered by ``order_col`` or as stored; returns their paths."""
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    t = t.sort_by(order_col) if order_col else t
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, idx in enumerate(np.array_split(np.arange(t.num_rows), parts)):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.take(idx), path)
        paths.append(path)
    return paths


def run_with_restart(tmp_path, data_dir, table, order_col, job, parts=3, **kwargs):
    """Run ``job`` on the first landed file, then again after the rest have landed."""
    staged = tmp_path / "staged"
    landing = tmp_path / "landing"
    os.makedirs(landing)
    files = land_in_parts(data_dir, table, order_col, parts, str(staged))
    shutil.copy(files[0], landing)
    out = str(tmp_path / "out")
    job(data_dir=data_dir, out_dir=out, source=str(landing), max_files_per_trigger=1, **kwargs)
    for f in files[1:]:
        shutil.copy(f, landing)
    return job(data_dir=data_dir, out_dir=out, source=str(landing), max_files_per_trigger=1, **kwargs)


def same_rows(a, b):
    assert set(a.columns) <= set(b.columns)
    ra, rb = spark_rows(a)[1], spark_rows(b.select(*a.columns))[1]
    missing, extra = Counter(rb) - Counter(ra), Counter(ra) - Counter(rb)
    assert not missing and not extra, (len(ra), len(rb), list(missing)[:3], list(extra)[:3])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cut_throughput_stream_counts_every_print_once(spark, data_root, tmp_path, folder):
    data_dir = f"{data_root}/{folder}"
    got = run_with_restart(tmp_path, data_dir, "bench_events", None,
                           lambda **kw: cut_throughput_stream(spark, **kw))
    events = pq.read_table(os.path.join(data_dir, "bench_events.parquet")).to_pandas()
    prints = events[events["kind"] == "print"].drop_duplicates("seq")
    slot = (prints["event_at"] + np.timedelta64(450, "s")).dt.floor("15min")
    expected = Counter(zip(prints["username"].where(prints["username"].notna(), None), [ts.to_pydatetime() for ts in slot]))
    rows = spark_rows(got)[1]
    assert Counter({(tech, s): n for tech, s, n in rows}) == expected
    assert len(rows) == len(expected)
