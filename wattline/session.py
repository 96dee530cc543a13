"""Session helpers: the settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

# Settings every job expects; a cluster may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffles start with many partitions and are merged at run time to about
    # this size, so one setting serves a test machine and a large cluster.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "wattline", extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs are tuned for.

    ``shuffle_partitions`` is left to the cluster's own setting unless given:
    on large inputs it should be high (input bytes over the advisory size, or
    more), since adaptive execution merges small partitions but never splits
    an aggregate's. Small local runs pass a number near the core count.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    This is the context's checkpoint folder, which Spark takes from
    ``spark.checkpoint.dir`` or from ``setCheckpointDir``. Only a local-mode
    session without either gets a private folder of its own; a cluster session
    without one is an error, because a machine-local folder is not visible to
    the other executors.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            configured = tempfile.mkdtemp(prefix="wattline-")
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared work root."""
    root = work_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def stage(df, purpose: str = "stage"):
    """Write ``df`` as Parquet to a fresh folder in the shared work root and read it back.

    This cuts the lineage like ``checkpoint()`` but with a columnar file
    format, and the rows read back are exactly those written, so later
    actions see one fixed result even if executors are lost.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, purpose)
    df.write.parquet(path)
    # The known schema saves a look into the files.
    return spark.read.schema(df.schema).parquet(path)


def with_size_check(small: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``small`` marked for a broadcast join if a count shows that it is small; else any join will do."""
    return broadcast(small) if small.count() <= max_rows else small


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path``; a storage error is raised, not taken for a no."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
