"""All dashboard reports for one moment, each stored as a table that dashboards can query."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.functions.timefmt import DEFAULT_AS_OF, to_datetime
from labflow.plans import reports, throughput
from labflow.sinks import OutputFolder

# Per report: the column its figures are about, and the columns that hold them.
FIGURES = {
    "location_board": ("location", ["block_count"]),
    "run_matrix": ("location_id", ["run1", "run2", "run3", "run4", "total"]),
    "status_funnel": ("stage", ["count"]),
    "blocks_by_tech": ("tech", ["block_count"]),
}


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Replace the stored report tables with those of ``as_of``; returns one row per figure.

    Technicians' blocks cover the seven days before the date of ``as_of``.
    """
    out = OutputFolder(spark, "dashboard", out_dir)
    midnight = dt.datetime.combine(to_datetime(as_of).date(), dt.time())
    tables = {
        "location_board": reports.location_board(spark, data_dir, as_of),
        "run_matrix": reports.run_matrix(spark, data_dir, as_of, out_dir=f"{out.path}/run_matrix_json"),
        "status_funnel": throughput.status_funnel(spark, data_dir, as_of),
        "blocks_by_tech": throughput.blocks_by_tech(spark, data_dir, midnight - dt.timedelta(days=7), midnight),
    }
    figures = []
    for name, table in tables.items():
        item, columns = FIGURES[name]
        figures.append(out.table(name, table).unpivot([item], columns, "figure", "value").select(
            F.lit(name).alias("report"), F.col(item).alias("item"), "figure", F.col("value").cast("bigint").alias("value")))
    return reduce(DataFrame.unionByName, figures)


DASHBOARD_REFRESH_SQL = f"""
SELECT 'location_board' AS report, location AS item, 'block_count' AS figure, block_count AS value
FROM ({reports.LOCATION_BOARD_SQL})
UNION ALL SELECT 'status_funnel', stage, 'count', count FROM ({throughput.STATUS_FUNNEL_SQL})
UNION ALL SELECT 'blocks_by_tech', tech, 'block_count', block_count FROM ({throughput.BLOCKS_BY_TECH_SQL})
""" + "".join(f"UNION ALL SELECT 'run_matrix', location_id, '{c}', {c} FROM ({reports.RUN_MATRIX_SQL})\n"
              for c in FIGURES["run_matrix"][1])
