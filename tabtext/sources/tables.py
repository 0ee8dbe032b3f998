"""Reading named Parquet tables and locating the job's shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KEY = "_row_key"


def table_path(folder: str, name: str) -> str:
    """Path of table `name` inside `folder` (one ``<name>.parquet`` file or directory)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder`."""
    return spark.read.parquet(table_path(folder, name))


def with_row_key(table: DataFrame) -> DataFrame:
    """Add a stable 64-bit row key in column ``_row_key`` to a table just read from Parquet.

    The key hashes the file's name and size and the row's position inside the file,
    all taken from Parquet's hidden ``_metadata`` columns. It does not depend on how
    Spark splits or partitions the scan, nor on where the files are stored, so seeded
    random choices built on it (samples, splits) repeat exactly whatever the cluster
    size. Identical copies of a row get different keys, so each copy is drawn
    independently.
    """
    meta = F.col("_metadata")
    key = F.xxhash64(meta["file_name"], meta["file_size"], meta["row_index"])
    return table.select("*", key.alias(ROW_KEY))


def read_table_with_row_key(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` with the key that :func:`with_row_key` adds."""
    return with_row_key(read_table(spark, folder, name))


def stream_path(folder: str, name: str) -> str:
    """A glob that file streams can watch for table `name` in `folder`.

    A streaming file source needs a directory or a glob, not a single file; the
    one-character class turns ``name.parquet`` into a pattern that matches the table
    whether it is one file or a directory of part files, on any file system.
    """
    path = table_path(folder, name)
    return path[:-1] + "[" + path[-1] + "]"


def work_folder(spark: SparkSession) -> str:
    """Shared folder for outputs, checkpoints and saved models.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory), and the same
    in every session with that setting, so that models and checkpoints are found again. On a
    local master with neither set, a fresh temporary folder is made and registered, as
    a test session would; on a cluster the setting is required, because a
    machine-local folder would not be visible to other executors.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        # Spark makes a new folder for each session below the one that was set; the parent is stable.
        value = (spark.sparkContext.getCheckpointDir() or "").rstrip("/").rpartition("/")[0]
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    value = tempfile.mkdtemp(prefix="tabtext-")
    spark.sparkContext.setCheckpointDir(value)
    return value


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Folder for the outputs of `job` run over the tables in `source`.

    Different inputs get different folders, so runs over different data never
    overwrite each other.
    """
    tag = re.sub(r"[^A-Za-z0-9._-]+", "_", os.path.basename(source.rstrip("/")) or "root")
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return f"{work_folder(spark)}/tabtext/{job}/{tag}-{digest}"

