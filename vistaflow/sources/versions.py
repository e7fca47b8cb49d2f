"""Folders of tables that are replaced as a whole.

A new version is written beside the current one. A small pointer file, which is replaced in one
step, then names it. Whoever reads through the pointer finds the old or the new version whole,
also if a job stops at any point. Earlier versions stay where they are; remove them when no
reader can still use them. Their names start with an underscore, so a reader that does not know
of versions sees only what else lies in the folder.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from .files import open_folder, put
from .sinks import write_parquet

POINTER = "_current"


def new_version(folder: str) -> str:
    """A fresh folder for the tables of the next version."""
    return f"{folder.rstrip('/')}/_version-{uuid.uuid4().hex[:12]}"


def publish(version: str) -> None:
    """Make a completely written version the current one."""
    folder, _, name = version.rpartition("/")
    store, base = open_folder(folder)
    put(store, f"{base}/{POINTER}", name.encode())


def current_version(folder: str) -> str | None:
    """The folder of the current version; None if there is none yet."""
    store, base = open_folder(folder)
    if store.get_file_info(f"{base}/{POINTER}").type != fs.FileType.File:
        return None
    with store.open_input_file(f"{base}/{POINTER}") as file:
        return f"{folder.rstrip('/')}/{file.read().decode()}"


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the current version of the Parquet table ``folder``; it may read that table."""
    version = new_version(folder)
    write_parquet(df, version)
    publish(version)
    return df.sparkSession.read.parquet(version)


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of a table, or the plain Parquet files of a folder without versions."""
    return spark.read.parquet(current_version(folder) or folder)
