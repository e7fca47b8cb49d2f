"""Where the jobs read their tables and write their outputs.

Table-reading entry points take the folder that holds the stored tables
(``image_files.parquet``, ``image_archives.parquet``, ``image_features.parquet``).
Outputs that a job must write but the caller did not place go to a fresh folder below the
session's shared checkpoint folder (``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Without the setting it is a folder in the session's warehouse, which executors share too.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        folder = folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder.rstrip("/")


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A folder below the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/vistaflow/{purpose}-{uuid.uuid4().hex[:12]}"


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back, so that several steps share one result.

    Unlike a cache it outlives executors, takes none of their memory, and needs no release.
    """
    path = new_output_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
