"""Reading raw extracts, staging them, and writing or publishing results.

Raw extracts land as one Parquet dataset per table under a base folder, named
``table_<entity>``; their columns are named ``<field>_table_<entity>``.  The
loader's row key ``table_<entity>_precog_key`` is the one column without the
suffix.  Every reader here is lazy: column pruning and filters written later
reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the base folder by its logical name."""
    return spark.read.parquet(table_path(base_dir, name))


def read_raw(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    """Read the raw extract of an entity (``admissions`` reads ``table_admissions``)."""
    return read_table(spark, base_dir, f"table_{entity}")


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the catalog by a (possibly three-part) name,
    for sources kept in a metastore rather than in a folder."""
    return spark.table(name)


def raw_col(field: str, entity: str) -> str:
    """Raw column name of a field: ``raw_col('id', 'users') == 'id_table_users'``."""
    return f"{field}_table_{entity}"


def strip_suffix(df: DataFrame, entity: str, fields: list[str] | None = None) -> DataFrame:
    """Project a raw table onto field names without the ``_table_<entity>`` suffix.

    With ``fields`` the output holds exactly those fields in that order;
    otherwise every column keeps its position.  Types and values are untouched.
    """
    suffix = f"_table_{entity}"
    if fields is None:
        fields = [c[: -len(suffix)] if c.endswith(suffix) else c for c in df.columns]
    present = set(df.columns)
    cols = []
    for f in fields:
        src = f"{f}{suffix}" if f"{f}{suffix}" in present else f
        cols.append(F.col(f"`{src}`").alias(f))
    return df.select(*cols)


def publish_table(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a result to a new folder and give it a catalog name that other sessions read.

    The name is a view over the written files, so publishing again moves the
    name to the new files and leaves the old ones to whoever still reads them."""
    path = path or scratch_path(spark, name)
    df.write.parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
    return spark.read.parquet(path)


_LOCAL_ROOT: str | None = None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder).  Only a session with neither, as in a local test, gets a fresh
    folder under the system temporary directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    import tempfile

    if not spark.conf.get("spark.master", "local").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    try:
        sc = spark.sparkContext
        current = sc._jsc.sc().getCheckpointDir()
        if not current.isDefined():
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="caremart-ckpt-"))
        return sc._jsc.sc().getCheckpointDir().get().rstrip("/")
    except Exception:
        global _LOCAL_ROOT
        _LOCAL_ROOT = _LOCAL_ROOT or tempfile.mkdtemp(prefix="caremart-ckpt-")
        return _LOCAL_ROOT


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Persist a result as Parquet.  The default refuses to overwrite, so a table
    that is being read is never replaced in place."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a result to a new folder in the shared checkpoint area and read it back.

    This cuts the lineage (a lost executor recomputes from the written files,
    not from the whole plan) and makes later reads cheap.
    """
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
