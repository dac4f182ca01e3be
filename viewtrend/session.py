"""Session helpers: a configured SparkSession and a shared work folder for durable state."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on; settings the cluster or the caller already made win.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def get_session(app_name: str = "viewtrend", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """The running session or a new one; ``conf`` wins over the cluster's settings, those over the defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in (conf or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k, v in DEFAULT_CONF.items():
        if k not in (conf or {}) and not spark.sparkContext.getConf().contains(k):
            spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A session that runs on this machine alone may leave it unset: a fresh local folder is then
    created and registered.  On a cluster that would give every executor a folder of its own,
    so an unset folder is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="viewtrend-checkpoint-"))
        root = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/viewtrend/{name}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Intermediate tables of one job, written to the shared work folder.

    ``save`` computes a DataFrame once, cuts its lineage and survives lost executors, because
    the rows lie in shared storage.  ``drop`` deletes a table that no later step reads.  What a
    returned DataFrame still reads stays until the Python process ends.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self._count = 0
        atexit.register(_delete_quietly, spark, self.root)

    def path(self, name: str) -> str:
        """A new path for one table or folder of files of this job."""
        self._count += 1
        return f"{self.root}/{self._count:03d}-{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved.scratch_path = path
        return saved

    def drop(self, *saved: DataFrame) -> None:
        """Delete tables that ``save`` of this object returned."""
        for df in saved:
            if not df.scratch_path.startswith(self.root + "/"):
                raise ValueError(f"{df.scratch_path} is not a table of this job")
            delete(self.spark, df.scratch_path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the calling job made in this run."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def _delete_quietly(spark: SparkSession, path: str) -> None:
    try:
        delete(spark, path)
    except Exception:  # the JVM is gone at exit; shared storage then keeps the folder
        pass


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file on the cluster file system (overwriting one that exists)."""
    p, fs = _fs(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder on the cluster file system; [] when it does not exist."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
