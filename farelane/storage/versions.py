"""Versioned outputs with atomic commits.

Every write goes to a new subfolder, and an empty marker file in `_commits` then makes it the
current version. Readers never see partial output, and a failed run leaves the previous version
current. Only one writer per folder is supported at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from farelane.session import run_concurrently
from farelane.storage import files


class Version(NamedTuple):
    folder: str
    label: str


class VersionLog:
    """The commit log for one path. Versions are listed once, when the log is opened, oldest first."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        markers = (
            name.partition("=")
            for name in files.list_names(spark, f"{self._path}/_commits")
        )
        self.committed = [
            Version(f"{self._path}/{name}", unquote(label))
            for name, _, label in markers
        ]

    def has(self, label: str) -> bool:
        """Return whether a version with this label is committed. Used to detect replayed writes."""
        return any(version.label == label for version in self.committed)

    def commit(self, write_fn: Callable[[str], object], label: str = "") -> str:
        """Call `write_fn` on a new folder, commit it as the current version and return its path."""
        name = f"v{len(self.committed) + 1:08d}-{uuid.uuid4().hex[:8]}"
        folder = f"{self._path}/{name}"
        write_fn(folder)
        files.write_text(
            self._spark, f"{self._path}/_commits/{name}={quote(label, safe='')}", ""
        )
        self.committed.append(Version(folder, label))
        return folder

    def commit_once(self, label: str, write_fn: Callable[[str], object]) -> str:
        """Commit idempotently: if `label` is already committed, return its folder without writing."""
        existing_folders = (
            version.folder for version in self.committed if version.label == label
        )
        return next(existing_folders, None) or self.commit(write_fn, label)


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the current version's folder under `path`, or `path` itself if it is not versioned."""
    versions = VersionLog(spark, path).committed
    return versions[-1].folder if versions else path


def publish(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write `df` as a new table version and return a DataFrame that reads from it."""
    spark = df.sparkSession
    folder = VersionLog(spark, path).commit(df.write.format(file_format).save)
    return spark.read.schema(df.schema).format(file_format).load(folder)


def publish_atomically(
    tables: Mapping[str, DataFrame], path: str
) -> dict[str, DataFrame]:
    """Write the named tables as one new version, so that readers never mix two runs, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    folder = VersionLog(spark, path).commit(partial(write_tables, tables))
    return {
        name: spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in tables.items()
    }


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write the tables concurrently as Parquet, each to a subfolder named after the table."""
    write_tasks = [
        partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()
    ]
    run_concurrently(next(iter(tables.values())).sparkSession, write_tasks)
