"""Stored tables as immutable, numbered versions.

A stored table at ``root`` is a set of folders ``v=<n>.<attempt>``; every
write goes to a fresh folder and never touches an older one, and a version
counts once its writer's completion marker (``_SUCCESS``) is there. Readers
take the newest complete version, so:

* replacing a table is writing version n + 1: a run stopped part way leaves
  an incomplete folder that readers ignore, and the previous version stays
  readable meanwhile; running again simply writes a complete version;
* a merge reads the newest complete version below the one it writes, so a
  replayed merge (a rerun, or a micro-batch retried by Structured Streaming)
  rebuilds the same version from the same input;
* nothing is ever deleted by this library; old versions are left for the
  operators' retention policy.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUCCESS = "_SUCCESS"
PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def _parse(name: str) -> int | None:
    if not name.startswith(PREFIX):
        return None
    number = name[len(PREFIX):].split(".", 1)[0]
    return int(number) if number.isdigit() else None


def complete_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Complete versions under ``root``: number -> folder (one per number)."""
    root = root.rstrip("/")
    if not path_exists(spark, root):
        return {}
    fs, hpath = _fs(spark, root)
    found: dict[int, str] = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        number = _parse(name)
        if status.isDirectory() and number is not None and is_complete(spark, f"{root}/{name}"):
            # two complete attempts of one version hold the same rows; take one deterministically
            if number not in found or name > found[number].rsplit("/", 1)[-1]:
                found[number] = f"{root}/{name}"
    return found


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(complete_versions(spark, root))


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    versions = [v for v in committed_versions(spark, root) if below is None or v < below]
    return versions[-1] if versions else None


def version_path(spark: SparkSession, root: str, version: int) -> str:
    """Folder of a complete version."""
    return complete_versions(spark, root)[version]


def new_version_path(root: str, version: int) -> str:
    """A fresh folder for writing ``version`` (a new attempt each call)."""
    return f"{root.rstrip('/')}/{PREFIX}{version}.{uuid.uuid4().hex}"


def _writer(df: DataFrame, partition_by: list[str] | None) -> DataFrameWriter:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def write_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as ``version`` of the table at ``root`` into a fresh folder."""
    path = new_version_path(root, version)
    _writer(df, partition_by).parquet(path)
    return path


def replace_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Make ``df`` the current content of the table at ``root`` (a new version)."""
    current = latest_version(df.sparkSession, root)
    return write_version(df, root, 0 if current is None else current + 1, partition_by)


def replace_together(tables: dict[str, DataFrame], root: str, keys: dict[str, str] | None = None) -> str:
    """Make the tables the current content at ``root``, all at once.

    They share one version folder, which counts only after the last of them
    is written; until then readers see the complete earlier set. ``keys`` names
    tables to write in buckets of a column (see ``write_bucketed``).
    """
    keys = keys or {}
    spark = next(iter(tables.values())).sparkSession
    current = latest_version(spark, root)
    folder = new_version_path(root, 0 if current is None else current + 1)
    for name, df in tables.items():
        if name in keys:
            write_bucketed(df, f"{folder}/{name}", keys[name])
        else:
            _writer(df, None).parquet(f"{folder}/{name}")
    mark_complete(spark, folder)
    return folder


def _bucket_table(path: str) -> str:
    return f"carestat_{hashlib.md5(path.encode()).hexdigest()}"


def write_bucketed(df: DataFrame, path: str, key: str) -> None:
    """Write the rows in as many buckets of ``key`` as the session has shuffle partitions.

    Tables written so under one setting join on the key without a shuffle. The
    rows of one key share a bucket, so very frequent keys belong in a table of
    their own. The files stay readable as plain Parquet.
    """
    count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(count, key).write.mode("errorifexists").format("parquet").bucketBy(count, key).sortBy(key)
     .option("path", path).saveAsTable(_bucket_table(path)))
    df.sparkSession.range(1).select(F.lit(key).alias("key"), F.lit(count).alias("buckets")).write.json(f"{path}_layout")


def read_bucketed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table written by ``write_bucketed``, in this or another session."""
    layout = spark.read.schema("key string, buckets int").json(f"{path}_layout").first()
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_bucket_table(path)} ({columns}) USING parquet "
              f"CLUSTERED BY (`{layout.key}`) SORTED BY (`{layout.key}`) INTO {layout.buckets} BUCKETS LOCATION '{location}'")
    return spark.table(_bucket_table(path))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the completion marker of a version folder assembled by several writers."""
    fs, _ = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{SUCCESS}"), False).close()


def current_folder(spark: SparkSession, root: str) -> str:
    """Folder of the newest complete version."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete table at {root}")
    return version_path(spark, root, version)


def read_stored(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The newest complete version of a stored table."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(current_folder(spark, root))


def read_version(spark: SparkSession, root: str, version: int, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(version_path(spark, root, version))
