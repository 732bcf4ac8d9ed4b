"""Spark session and working-folder helpers.

Jobs never pick a machine-local scratch folder on their own: lineage is cut and
intermediate tables are written under the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent (a laptop, a unit test)
does :func:`work_dir` create a private temporary folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "labflow",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    ``shuffle_partitions`` is the starting width of every shuffle. Leave it out on a cluster, so
    that the cluster's own setting holds.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset, a local session gets a
    private temporary folder; on a cluster, where executors would not see it, this is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        configured = tempfile.mkdtemp(prefix="labflow-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under :func:`work_dir`."""
    root = work_dir(spark).rstrip("/")
    return f"{root}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds many branches of a plan, which Spark
    would otherwise recompute in every branch. A reliable checkpoint survives the
    loss of the executors that computed it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
