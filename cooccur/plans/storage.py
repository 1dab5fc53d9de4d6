"""Output folders, completion marks and small metadata files.

Jobs that store stage tables, incremental state or stream checkpoints keep
them under the shared folder the cluster names in ``spark.checkpoint.dir``,
so that any executor (and a restarted driver) can read them.  A folder of our
own is created only where that setting is absent and Spark runs in local
mode; on a cluster without the setting the job refuses to start rather than
use a machine-local folder.

Files are reached through Hadoop's FileSystem API, so the same code works on
local disks, HDFS or object stores.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors before running this job"
            )
        root = tempfile.mkdtemp(prefix="cooccur-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work root for one run."""
    return f"{work_root(spark)}/cooccur/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Besides saving work where a table is read several times, it leaves a later join
    free to shuffle the table and so to split the partitions of hot keys."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def write_small_file(spark: SparkSession, path: str, content: str) -> None:
    """Create a small UTF-8 file; fails if it exists, so marks never change."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(content.encode("utf-8")))
    finally:
        stream.close()


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Content of a small UTF-8 file, or None when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    length = int(fs.getFileStatus(hpath).getLen())
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        buffer = jvm.java.io.ByteArrayOutputStream()
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buffer, max(length, 1), False)
        return bytes(buffer.toByteArray()).decode("utf-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if absent)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def file_stamps(spark: SparkSession, files: list[str]) -> list[str]:
    """URI, size and time of the last change of each file, as ``inputFiles`` names them."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    stamps = []
    for file in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        status = path.getFileSystem(conf).getFileStatus(path)
        stamps.append(f"{file} {status.getLen()} {status.getModificationTime()}")
    return stamps


def require_absent(spark: SparkSession, path: str) -> None:
    """Refuse to write into an existing output."""
    if exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")
