"""Session helpers: a local session for tools and tests, and the shared
folder that jobs use for checkpoints and written stage tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "inclusio") -> SparkSession:
    """A local session with adaptive execution on and the UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``.

    Only a local session without the setting gets a fresh folder of its
    own (and the setting is filled in); on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        current = sc._jsc.sc().getCheckpointDir()
        path = current.get() if current.isDefined() else None
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="inclusio-")
    sc.setCheckpointDir(path)
    return path.rstrip("/")


def computed_once(df: DataFrame) -> DataFrame:
    """A checkpoint of ``df`` in the shared folder.  Its rows are held in
    executor storage while they are written, or Spark would compute them twice."""
    shared_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = held.checkpoint(eager=True)
    held.unpersist()
    return saved


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, label: str, base: str, *parameters: object) -> str:
    """The folder under the shared folder of one job over the inputs in
    ``base`` with these parameters.  The same call finds it again, so a job
    that stopped goes on there; changed inputs or parameters give another."""
    made_from = "|".join([input_stamp(spark, base), *map(str, parameters)])
    return f"{shared_dir(spark)}/{label}-{hashlib.sha256(made_from.encode()).hexdigest()[:16]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can write."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table folder was written to the end (it holds the
    ``_SUCCESS`` marker that Spark's writers leave last)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def input_stamp(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of all files under ``path``:
    another one after any change."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()
