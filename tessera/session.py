"""Session construction and the shared storage root for jobs that persist data."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Session setting with the folder that staged copies go to during a job.
STAGING = "tessera.staging"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  app_name: str = "tessera", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    ``master=None`` keeps the master and partition count given by spark-submit.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions and master:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local session names none (a laptop or a test), a fresh local folder is made and
    recorded in the session, so later calls agree on one root. On a cluster it must be set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and not re.fullmatch(r"local(\[[\d*, ]+\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="tessera-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_root(spark: SparkSession, name: str) -> str:
    """A new folder under the storage root for one call of a job that keeps state.

    Jobs that upsert or resume keep their state where the caller says; when the caller
    names no root, each call gets its own, so separate calls never mix their state.
    """
    import uuid

    return f"{storage_root(spark)}/{name}/{uuid.uuid4().hex[:12]}"


@contextmanager
def copies_removed(spark: SparkSession) -> Iterator[None]:
    """For a job that stores its results: copies that it stages go when it ends.

    They lie in a folder of their own, made for this job. What the job returns must read its stored
    results, not staged copies.
    """
    before, folder = spark.conf.get(STAGING, None), fresh_root(spark, "_staged")
    spark.conf.set(STAGING, folder)
    try:
        yield
    finally:
        spark.conf.unset(STAGING) if before is None else spark.conf.set(STAGING, before)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stage(df):
    """Write ``df`` as a Parquet table under the shared storage root and read it back.

    Cuts lineage like ``checkpoint()`` but with one columnar write instead of a
    recomputation plus row serialization; every later use reads the same stored rows,
    even if executors are lost.
    """
    import uuid

    spark = df.sparkSession
    path = f"{spark.conf.get(STAGING, None) or storage_root(spark) + '/_staged'}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
