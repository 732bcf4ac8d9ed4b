"""Per-key "latest earlier value" that stays parallel when one key holds a large share of rows.

Several jobs need the value set by the latest earlier event of the same key: the user logged in at
a scan station, or the next print of a block. A window partitioned by the key would hand a hot key
(a busy station) to a single task. Instead the order axis, which is made of whole numbers that are
unique within a key, is cut into ranges of ``span`` numbers. A (key, range) chunk thus never has more
than ``span`` rows, however hot the key is and however large the table:

1. each chunk is reduced to its last set value (a grouped ``max_by``),
2. a small window over those per-chunk summaries gives each chunk the value carried
   in from the chunks before it, and
3. a window inside each (key, chunk) finds the latest value, the carried-in one being its
   first row.

Only step 2 is keyed by the bare key, and it sees one row per chunk.

Where order numbers lie far apart, a fixed span gives nearly every row a chunk of its own, and step 2
gets as many rows as the table has. :func:`in_ranges` cuts such a table by how dense its numbers are,
and shuffles it once for all carries that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_SPAN = 1 << 20
RANGE = "_range"
RANGE_ROWS = 1 << 12


def in_ranges(df: DataFrame, order: str, rows: int = RANGE_ROWS) -> DataFrame:
    """Add :data:`RANGE`, the range of ``order`` that a row lies in, and bring each range's rows together.

    A range holds about ``rows`` rows of all keys, going by the middle half of the table, so that
    a few stray numbers don't stretch it. :func:`carry_last` keeps to these ranges.
    """
    count, middle = df.agg(F.count(order), F.percentile_approx(order, [0.25, 0.75], 1000)).first()
    span = max(1, (middle[1] - middle[0]) * 2 * rows // count) if count else 1
    return df.withColumn(RANGE, _floor_div(order, span)).repartition(RANGE)


def _floor_div(number: str, span: int) -> Column:
    return F.expr(f"({number} - pmod({number}, {span}L)) DIV {span}L")


def carry_last(df: DataFrame, keys: list[str], order: Column, value: Column, is_set: Column, out: str,
               inclusive: bool = True, span: int = CHUNK_SPAN) -> DataFrame:
    """Add ``out``: the ``value`` of the latest row (by ``order``) of the same ``keys``
    where ``is_set`` holds, at or before the current row (strictly before when
    ``inclusive`` is false). NULL when there is none. ``order`` must be a whole number,
    unique within a key; key columns must not be NULL. Rows from :func:`in_ranges` stay where they
    are, and ``order`` must then rise with the column that they were cut by.

    A set row may carry a NULL value (a logout clearing a user); ``out`` is then NULL
    although a value was set, which is what callers want.
    """
    chunked = (
        df.withColumn("_o", order)
        .withColumn("_v", F.when(is_set, F.struct(value.alias("v"))))
        .withColumn("_own", F.lit(True))
    )
    chunk = RANGE if RANGE in df.columns else "_chunk"
    if chunk not in df.columns:
        chunked = chunked.withColumn(chunk, _floor_div("_o", span))
    summary = chunked.groupBy(*keys, chunk).agg(
        F.max_by(F.col("_v"), F.when(F.col("_v").isNotNull(), F.col("_o"))).alias("_last")
    )
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, chunk, F.last("_last", ignorenulls=True).over(before).alias("_v"))
    carried = carried.filter(F.col("_v").isNotNull())
    if chunk == RANGE:
        carried = carried.repartition(RANGE)
    upto = 0 if inclusive else -1
    carried_first = [F.asc_nulls_first("_own"), F.col("_o")]
    inside = Window.partitionBy(*keys, chunk).orderBy(*carried_first).rowsBetween(Window.unboundedPreceding, upto)
    return (
        chunked.unionByName(carried, allowMissingColumns=True)
        .withColumn(out, F.last("_v", ignorenulls=True).over(inside).getField("v"))
        .filter("_own")
        .drop("_o", "_v", "_own", "_chunk")
    )
