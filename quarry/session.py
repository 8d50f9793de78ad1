"""Session construction and shared-storage settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock for zone-less timestamps,
# adaptive execution for runtime re-planning (skewed joins, partition
# coalescing, broadcast conversion after a stage has measured its output).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "quarry",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Return a session with the defaults above (local use and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor must reach; a cluster session without it is refused. Only a
    local session gets a private scratch folder when it has none.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="quarry-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used location under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """A location that does not exist yet where a job writes ``name``.

    Under ``out_dir`` it is ``out_dir/name``, or ``out_dir/name-<id>`` when an
    earlier run left ``name`` there; without ``out_dir`` it is a fresh folder
    under the checkpoint folder. Jobs never delete or overwrite what they did
    not write themselves in the same run.
    """
    if out_dir:
        candidate = f"{out_dir.rstrip('/')}/{name}"
        if not path_exists(spark, candidate):
            return candidate
        return f"{candidate}-{uuid.uuid4().hex[:12]}"
    return scratch_path(spark, name)


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table as Parquet in the shared folder and read it from there.

    Later steps read only the columns they need, and tasks re-run after an
    executor loss read the same rows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate result to the shared checkpoint folder and read it from there.

    Used for aggregates that feed both a driver-side decision (pivot values,
    bounds) and the rest of the plan, so the large input is scanned once and
    a re-run task after an executor loss reads the same values.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
