"""Spark session defaults and shared-folder helpers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a fund job wants regardless of cluster size: adaptive execution sizes
# shuffles and turns small joins into broadcasts from measured sizes, and skew
# splitting protects the hot exchange-traded fund key.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpoint files of intermediate tables go away once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "fundlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it. The
    setting is read from the session; where it is unset (local runs), a folder
    given to ``SparkContext.setCheckpointDir`` is used instead. The folder is
    registered with the SparkContext so ``DataFrame.checkpoint()`` uses it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fundlens/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Checkpoint a small intermediate table (one row per fund or code) to the shared folder.

    Used where several branches of one job read the same small table: Spark
    would otherwise recompute it, and its NAV scan, once per branch. The
    checkpoint also cuts the lineage, so a lost executor recomputes from here.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run in this block remove their shuffle files at their end, not when the driver collects garbage.

    For a large query whose result is written out, so that the next one has its disk space.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


class RunTables:
    """Intermediate tables of one loop, each written as Parquet and read back.

    Unlike a checkpoint, a table read back has its real size in Spark's plans; over the rounds of a loop, the estimates
    that checkpoints hand on multiply until planning takes longer than the work. A name holds one table at a time, and
    leaving the ``with`` block removes all of them with the folder, which is this object's own.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder, self._paths, self._n = spark, new_run_folder(spark, name), {}, 0

    def keep(self, name: str, df):
        """Write ``df`` as the table ``name``, in place of the one before, which ``df`` may read."""
        self._n += 1
        path, old = f"{self._folder}/{self._n}", self._paths.get(name)
        df.write.parquet(path)
        self._paths[name] = path
        if old:
            self._remove(old)
        return self._spark.read.schema(df.schema).parquet(path)

    def _remove(self, path: str) -> None:
        hpath = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)

    def __enter__(self) -> "RunTables":
        return self

    def __exit__(self, *failure) -> None:
        self._remove(self._folder)
