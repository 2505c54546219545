"""Where jobs keep what they write, and small file-system helpers.

Jobs write to a *store*: a folder on storage every executor sees. Callers pass
it explicitly; ``default_store`` derives one from the session, preferring
``spark.wattline.store`` and otherwise a folder beside Spark's checkpoint
directory. File checks go through Hadoop's FileSystem API so they work the
same on local disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Without these the writer trims spaces that belong to names.
CSV_WRITE = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
STORE_CONF = "spark.wattline.store"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; set a fresh local one only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattline-ckpt-"))
    return sc.getCheckpointDir()


def default_store(spark: SparkSession, folder: str) -> str:
    """The store for what is derived from the tables in ``folder``.

    Each input folder has a store of its own, so nothing saved for one dataset is
    ever returned for another.
    """
    fs, path = file_system(spark, folder)
    key = hashlib.sha256(fs.makeQualified(path).toString().encode()).hexdigest()[:16]
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return f"{configured.rstrip('/')}/{key}"
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base.rsplit('/', 1)[0]}/wattline-store/{key}"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and ``path`` as it names it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one that exists)."""
    fs, p = file_system(spark, path)
    fs.create(p, True).close()


def list_dirs(spark: SparkSession, path: str) -> list:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def write_partitioned(df: DataFrame, path: str, partition_by, fmt: str = "parquet", gathered: bool = False) -> None:
    """Write replacing only the partitions present in ``df`` (dynamic overwrite).

    Rows of a partition are brought together first, and large ones split, so the
    number of files follows the data and not the number of tasks. Rows read from a
    table with the same partitions are ``gathered`` already.
    """
    writer = (
        (df if gathered else df.hint("rebalance", *partition_by)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )
    if fmt == "csv":
        writer.options(**CSV_WRITE).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a whole table (Parquet, or CSV with a header)."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.options(**CSV_WRITE).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (staging output)."""
    fs, p = file_system(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Move a finished folder into place; the parent of ``dst`` is created if needed."""
    fs, s = file_system(spark, src)
    _, d = file_system(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def run_folder(spark: SparkSession, base: str, prefix: str) -> str:
    """A fresh folder name under ``base`` for one run's staging output."""
    import uuid

    return f"{base.rstrip('/')}/_staging/{prefix}-{uuid.uuid4().hex}"
