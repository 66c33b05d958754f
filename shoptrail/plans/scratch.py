"""Where jobs keep intermediate files: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without one (a test or a laptop) gets a fresh temporary folder; on a
    cluster a missing setting is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="shoptrail-checkpoint-")
        spark.conf.set(CHECKPOINT_KEY, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A fresh scratch folder that is removed at the end, for files that no result reads.

    Until then, Spark also removes the shuffle files of each query as it ends.
    """
    folder, before = scratch_folder(spark, purpose), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield folder
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(rows: DataFrame, purpose: str, within: str | None = None) -> DataFrame:
    """``rows`` written to a fresh folder of the shared checkpoint folder, or of one ``within`` it, and read back."""
    target = f"{within}/{purpose}-{uuid.uuid4().hex[:12]}" if within else scratch_folder(rows.sparkSession, purpose)
    rows.write.option("compression", "zstd").parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)
