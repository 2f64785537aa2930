"""Session settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster's own values take precedence
# when the session already exists.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for trying the jobs on one machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("headwaylab")
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh folder of its own; on a cluster the setting must
    name storage every executor can reach.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="headwaylab-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from the file system's summary."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def size_shuffles(spark: SparkSession, total_input_bytes: int,
                  partition_bytes: int = 256 * 1024 * 1024, expansion: float = 3.0) -> int:
    """Size shuffles for an input of ``total_input_bytes`` and apply the settings.

    Compressed columnar input grows when decoded into shuffle rows, so the
    initial partition count assumes ``expansion`` times the input size at
    ``partition_bytes`` per partition; adaptive execution then merges small
    partitions back to ``partition_bytes`` and splits skewed join partitions.
    Returns the initial partition count.
    """
    cores = spark.sparkContext.defaultParallelism
    wanted = int(total_input_bytes * expansion // partition_bytes) + 1
    partitions = max(2 * cores, wanted)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return partitions


def output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The fixed output folder of ``job`` for the input in ``tables_dir``.

    Rerunning the job on the same input writes to the same folder, so its
    tables replace the earlier run's.
    """
    tag = re.sub(r"[^0-9A-Za-z]+", "_", tables_dir.rstrip("/")).strip("_")
    return f"{shared_dir(spark)}/{job}/{tag}"
