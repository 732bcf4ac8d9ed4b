"""Polls of the order feed against a plain loop over the same rows, with stops in between."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from labflow.operators.orders import CHANGED_COLS
from labflow.plans.sync import CURSOR
from labflow.functions.timefmt import to_datetime
from labflow.streaming import polls


def polls_one_by_one(rows, limit):
    """(poll, row) pairs as repeated capped selections give them."""
    rows, cursor, found, poll = sorted(rows, key=lambda r: r.status_date), to_datetime(CURSOR), [], 0
    while rest := [r for r in rows if r.status_date > cursor]:
        poll, cursor = poll + 1, rest[:limit][-1].status_date
        found += [(poll, *[r[c] for c in CHANGED_COLS]) for r in rest if r.status_date <= cursor]
    return Counter(found)


@pytest.mark.parametrize("ahead", [1, 100])
def test_polls_deliver_every_row_once_across_stops(spark, data_root, tmp_path, monkeypatch, ahead):
    monkeypatch.setattr(polls, "POLLS_AHEAD", ahead)
    feed = spark.read.parquet(f"{data_root}/odd/lis_orders.parquet").filter("status_date < '2026-02-22'")
    # Whole hours give many rows the same date.
    feed = feed.withColumn("status_date", feed.status_date.substr(1, 13).cast("timestamp_ntz")
                           if ahead == 1 else feed.status_date)
    feed.repartition(3).write.parquet(str(tmp_path / "landing"))
    want = polls_one_by_one(feed.distinct().collect(), 150)
    assert len({poll for poll, *_ in want}) > 3

    def run(**kwargs):
        return Counter(tuple(r) for r in polls.order_poll_stream(
            spark, data_root, str(tmp_path / "out"), str(tmp_path / "landing"), limit=150, **kwargs).collect())

    assert run(max_polls=2) == Counter({r: n for r, n in want.items() if r[0] <= 2})
    assert run() == want
    assert run() == want


def test_poll_ends_collect_few_dates(spark, monkeypatch):
    """Invented dates, some with more rows than a poll; the driver gets less than their list."""
    monkeypatch.setattr(polls, "POLLS_AHEAD", 20)
    start, rng = to_datetime(CURSOR), random.Random(4)
    counts = [rng.choice([1, 1, 2, 3, 25]) for _ in range(3000)]
    dates = [start + dt.timedelta(seconds=i + 1) for i, n in enumerate(counts) for _ in range(n)]
    want, rows = [], 0
    for i, n in enumerate(counts):
        rows += n
        if rows >= 10 or i == len(counts) - 1:
            want.append(start + dt.timedelta(seconds=i + 1))
            rows = 0
    feed = spark.createDataFrame([(d,) for d in dates], "status_date timestamp_ntz").repartition(5)
    assert polls.poll_ends(feed, 10) == want
    assert polls.poll_ends(feed.limit(0), 10) == []
    assert len(polls.poll_chains(np.array(counts), 10)) <= 11
