"""Stored tables: Parquet and JSON Lines sinks, reuse of complete tables,
versioned snapshots, and the shared work folder of a session.

Paths go through Hadoop's file system API, so the same code works on a
local disk, HDFS or an object store.  A table counts as complete only when
Spark's commit has written its ``_SUCCESS`` marker.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Marker file written by Spark's output committer when a write job succeeds.
SUCCESS_MARKER = "_SUCCESS"
# Text form of dates in JSON copies.
JSON_DATE_FORMAT = "yyyy-MM-dd"
# Folder name prefix of one version of a snapshot table.
VERSION_PREFIX = "v="


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote (used only for its own outputs)."""
    p, fs = _path(spark, path)
    fs.delete(p, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write job finished."""
    return path_exists(spark, path.rstrip("/") + "/" + SUCCESS_MARKER)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's job outputs.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder
    set on the SparkContext).  Only a local-mode session without one gets a
    fresh local folder, set as its checkpoint folder; on a cluster a job that
    writes needs a folder every executor can reach, so it must be named.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="obitus-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/obitus/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=()) -> None:
    """Write a table as Parquet (``overwrite`` replaces any previous one)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a JSON Lines copy, dates as ``yyyy-MM-dd`` text.  NULL fields
    are left out of their object, as Spark's JSON writer does."""
    df.write.mode(mode).option("dateFormat", JSON_DATE_FORMAT).option("encoding", "UTF-8").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON Lines copy back with a declared schema."""
    return spark.read.schema(schema).json(path)


def materialize_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Return the stored table at ``path`` when a complete one exists;
    otherwise build it, store it and return the stored copy.

    A folder without ``_SUCCESS`` (an interrupted write) is rebuilt.
    """
    if not is_complete(spark, path):
        write_parquet(build(), path, mode="overwrite")
    return spark.read.parquet(path)


def _versions(spark: SparkSession, path: str, marker: str) -> list[int]:
    found = []
    for name in list_folders(spark, path):
        if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            version = int(name[len(VERSION_PREFIX):])
            if is_complete(spark, version_path(path, version) + marker):
                found.append(version)
    return sorted(found)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{version:012d}"


def latest_version(spark: SparkSession, path: str, marker: str = "") -> int | None:
    """Highest complete version of a snapshot table, or None.

    ``marker`` is a sub-folder whose ``_SUCCESS`` makes a version complete;
    by default the version folder's own marker.
    """
    versions = _versions(spark, path, marker)
    return versions[-1] if versions else None
