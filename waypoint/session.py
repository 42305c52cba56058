"""Session helpers: the shared work folder and a session builder for local runs.

Jobs that cut lineage or publish tables write below the folder the cluster
names in ``spark.checkpoint.dir``.  The library never invents a folder of
its own on a cluster: if the setting is missing it raises.  Only a
single-machine (``local[...]``) session without the setting gets a fresh
scratch folder, since there every task shares one disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, activating it on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="waypoint-ck-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(master: str = "local[8]", partitions: int = 8,
                  checkpoint_dir: str | None = None, app: str = "waypoint") -> SparkSession:
    """Build a local session with the settings the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    This cuts lineage like a reliable checkpoint, but computes the input
    once, stores it column-wise and compressed, and gives later scans
    column pruning, filter pushdown and size statistics for adaptive
    planning.  Values computed from partition layout (chunk numbers) are
    pinned by the write, so a recomputation after a lost executor reads the
    same rows.
    """
    return write_stage(df, name)[0]


def write_stage(df: DataFrame, name: str = "stage") -> tuple[DataFrame, str]:
    """As :func:`materialize`, with the folder's path, for :func:`drop_stage`."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def drop_stage(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`write_stage` made in this run, once nothing reads it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
