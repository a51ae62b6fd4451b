"""Session helpers: a tuned local session and the shared work folder.

Jobs that write tables or stream state need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (partition coalescing,
# skew-join splitting, runtime broadcast choice on measured sizes) and a
# fixed time zone so date arithmetic never depends on the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(
    app_name: str = "ledgerlens", cores: int | str = "*", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A local session with the settings the library is tuned for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for written tables and stream state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a new private folder, registered as its
    checkpoint folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table many statistics will read.

    A reliable checkpoint into the session's shared checkpoint folder: the
    rows are written once and later jobs (and lost executors) read them
    back instead of recomputing the de-duplication.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
