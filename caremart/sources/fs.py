"""Small file-system queries (does a path exist, is it a file, list folders).

They go through Hadoop's FileSystem, so they work for any storage the cluster
reads (object stores, HDFS, local); a session without a JVM gateway falls
back to the local file system.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return None, None
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop(spark, path)
    return bool(fs.exists(p)) if fs is not None else os.path.exists(_local(path))


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop(spark, path)
    if fs is None:
        return os.path.isfile(_local(path))
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    p, fs = _hadoop(spark, path)
    if fs is None:
        local = _local(path)
        return sorted(os.listdir(local)) if os.path.isdir(local) else []
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))
