"""Polling the LIS order feed from a stored cursor, so that every changed order is delivered once."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.functions.timefmt import to_datetime, ts_lit
from labflow.operators.orders import CHANGED_COLS
from labflow.plans.sync import CURSOR
from labflow.schemas import LIS_ORDERS
from labflow.session import materialize
from labflow.sinks import OutputFolder
from labflow.streaming.runner import BatchVersions, read_if_exists, run_until_caught_up, table_stream

POLLS_AHEAD = 100


def next_ends(counts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows up to and with each date, and the place of the date that ends the poll after it (the length if none does)."""
    upto = np.cumsum(counts)
    return upto, np.searchsorted(upto, upto + limit)


def poll_chains(counts: np.ndarray, limit: int) -> pd.DataFrame:
    """What a span of dates does to the polls, for every date that can end the first poll in it.

    ``upto`` is the span's rows up to that date, ``polls`` the number of polls that then end in the span and
    ``left`` the rows after the last of them. The last row stands for a span in which no poll ends.
    """
    upto, after = next_ends(counts, limit)
    polls, left = [0] * (len(counts) + 1), [0] * (len(counts) + 1)
    for i in range(len(counts) - 1, -1, -1):
        ends = after[i] < len(counts)
        polls[i], left[i] = polls[after[i]] + 1, left[after[i]] if ends else int(upto[-1] - upto[i])
    first = np.unique(np.searchsorted(upto, np.arange(1, limit + 1)))
    first = first[first < len(counts)]
    return pd.DataFrame({"upto": [*upto[first], upto[-1]], "polls": [*(polls[i] for i in first), 0],
                         "left": [*(left[i] for i in first), upto[-1]]})


def poll_ends(rows: DataFrame, limit: int) -> list[dt.datetime]:
    """The last status date of each poll: the oldest ``limit`` rows after the poll before, and those of the same date.

    Dates are counted and put in order in spans. Each span reports how polls run through it from any start, at most
    ``limit`` rows for about :data:`POLLS_AHEAD` times as many dates; only these and the ends are collected.
    """
    counts = materialize(rows.groupBy("status_date").count())
    spans = counts.count() // (POLLS_AHEAD * limit) + 1
    dates = materialize(counts.repartitionByRange(spans, "status_date").withColumn("span", F.spark_partition_id()))

    def chains(key: tuple, span: pd.DataFrame) -> pd.DataFrame:
        return poll_chains(span.sort_values("status_date")["count"].to_numpy(), limit).assign(span=key[0])

    found = dates.groupBy("span").applyInPandas(chains, "span int, upto long, polls long, left long").toPandas()
    starts, waiting = {}, 0
    for span, chain in found.sort_values(["span", "upto", "polls"], ascending=[True, True, False]).groupby("span"):
        starts[span] = waiting
        at = int(np.searchsorted(chain["upto"], limit - waiting))
        waiting = int(chain["left"].iloc[at]) if at < len(chain) else waiting + int(chain["upto"].iloc[-1])

    def ends(key: tuple, span: pd.DataFrame) -> pd.DataFrame:
        span = span.sort_values("status_date")
        upto, after = next_ends(span["count"].to_numpy(), limit)
        at, places = int(np.searchsorted(upto, limit - starts[key[0]])), []
        while at < len(span):
            places.append(at)
            at = after[at]
        return span.iloc[places][["status_date"]]

    found = [r[0] for r in dates.groupBy("span").applyInPandas(ends, "status_date timestamp_ntz").collect()]
    return sorted(found) + ([dates.agg(F.max("status_date")).first()[0]] if waiting else [])


def order_poll_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
                      cursor: dt.datetime | str = CURSOR, limit: int = 1000, max_polls: int | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Poll until no order row is left (or ``max_polls`` are done); returns the rows of all polls so far.

    Each poll takes the oldest ``limit`` distinct rows by ``status_date`` after the one before it, and rows
    of the same date with them. Newly landed files are read once, as a stream. The table ``polls``
    holds what was delivered; its greatest date is the cursor from which a later run with the
    same ``out_dir`` goes on. Rows that land only after the cursor has passed their date are not delivered.

    The ends of all polls are found together, so a long backlog takes few jobs.
    """
    if limit < 1:
        raise ValueError("A poll takes at least one row.")
    out = OutputFolder(spark, "order_poll_stream", out_dir)
    landed, delivered = BatchVersions(spark, f"{out.path}/landed"), BatchVersions(spark, f"{out.path}/delivered")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        # Sorted files let each poll skip those that its dates don't reach.
        changed = df.filter(F.col("status_date") > ts_lit(cursor)).distinct()
        landed.write("orders", batch_id, changed.sortWithinPartitions("status_date"))

    run_until_caught_up(table_stream(spark, data_dir, "lis_orders", source, max_files_per_trigger),
                        f"{out.path}/_checkpoint", on_batch)
    orders = read_if_exists(spark, f"{landed.root}/orders")
    orders = spark.createDataFrame([], LIS_ORDERS) if orders is None else orders.drop("batch_id")

    # Each batch of polls is stored under the number of its last poll.
    done, after = delivered.last_committed() or 0, to_datetime(cursor)
    if done:
        after = delivered.read("polls", done).agg(F.max("status_date")).collect()[0][0]
    rest = orders.filter(F.col("status_date") > ts_lit(after)).distinct()
    ends = poll_ends(rest, limit)[:None if max_polls is None else max(max_polls - done, 0)]
    if ends:
        in_order, first = np.array(ends, dtype="datetime64[us]"), done + 1

        @F.pandas_udf("int")
        def poll(date: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(in_order, date.to_numpy().astype("datetime64[us]")) + first)

        polled = rest.filter(F.col("status_date") <= ts_lit(ends[-1])).select(poll("status_date").alias("poll"), *CHANGED_COLS)
        done += len(ends)
        delivered.write("polls", done, polled)
        delivered.commit(done)
    if not done:
        return orders.limit(0).select(F.lit(0).alias("poll"), *CHANGED_COLS)
    return spark.read.parquet(f"{delivered.root}/polls").filter(F.col("batch_id") <= done).drop("batch_id")
