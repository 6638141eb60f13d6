"""Session helpers: the shared checkpoint folder and per-run work folders.

Lineage is cut with ``DataFrame.checkpoint`` into the folder the cluster names
in ``spark.checkpoint.dir``; tables a job writes for its own use go under the
same folder. When the session names none, a folder under the session's
warehouse directory (``spark.sql.warehouse.dir``, shared storage on a cluster)
is used instead.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Tables are written once and read a few times, so size counts more than the time to compress.
COMPRESSION = "zstd"

# Folders of the tables that ``written`` made in this process.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and work tables: the configured one, else under the warehouse."""
    value = configured_checkpoint_dir(spark) or spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    return f"{spark.conf.get(WAREHOUSE_CONF).rstrip('/')}/_unifeed_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the context's checkpoint folder, setting it from ``shared_dir`` when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's tables, under the shared folder."""
    return f"{shared_dir(spark)}/unifeed-{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    The rows then no longer depend on their inputs and survive lost executors, so
    the shuffle files of the write are freed at its end. The folder is deleted by
    ``discard``, or when the application ends.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression=COMPRESSION)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def moved(table: DataFrame, path: str) -> bool:
    """Move the files of a table that ``written`` returned to ``path``; the table cannot be read afterwards.

    False if it has no files of its own or they cannot be moved there, as between two file systems.
    """
    folder = _folders.get(table)
    if folder is None:
        return False
    spark = table.sparkSession
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (folder, path))
    conf = spark._jsc.hadoopConfiguration()
    files = source.getFileSystem(conf)
    if files.getUri().toString() != target.getFileSystem(conf).getUri().toString():
        return False
    try:
        files.mkdirs(target.getParent())
        done = files.rename(source, target)
    except Py4JJavaError:  # between two mounts, for example
        return False
    if done:
        del _folders[table]
    return done


def discard(*tables: DataFrame | None) -> None:
    """Delete tables returned by ``written`` that nothing reads any more; anything else is left alone."""
    for table in tables:
        path = _folders.pop(table, None) if table is not None else None
        if path:
            folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
