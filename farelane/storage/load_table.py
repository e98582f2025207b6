"""Parquet tables that are loaded incrementally, with each load applied exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.session import create_local_dataframe
from farelane.storage.versions import VersionLog


class IncrementalTable:
    """A merge-on-read table for appends or upserts. Each load writes only its own rows, to a separate folder.

    `merge` reduces rows to one per key; it must preserve the schema and be associative and commutative,
    like sum or max. It is applied within each load on write and across folders on read. By default,
    rows are simply appended. Files are sorted by `sort_by` to enable data skipping.

    `compact` merges the loads into one folder. It has its own commit log, so it can run concurrently with loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        sort_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._loads = VersionLog(spark, path)
        self._empty = create_local_dataframe(spark, [], schema)
        self._merge = merge
        self._sort_by = sort_by

    def has(self, load_id: str | int) -> bool:
        return self._loads.has(str(load_id))

    def apply(self, load_id: str | int, df: DataFrame) -> None:
        """Commit a load atomically. Does nothing if `load_id` has already been applied."""
        if not self.has(load_id):
            self._loads.commit(
                self._sorted(self._merge(df.to(self._empty.schema))).write.parquet,
                str(load_id),
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of the last committed load."""
        return self._rows(self._live_folders())

    def compact(self) -> None:
        """Compact all committed loads into one folder, so readers open fewer files and skip the merge."""
        if len(folders := self._live_folders()) > 1:
            compacted_df = self._sorted(
                self._rows(folders).hint("rebalance", *self._sort_by)
            )
            self._compactions().commit(
                compacted_df.write.parquet, label=str(len(self._loads.committed))
            )

    def replaced_folders(self) -> list[str]:
        """Return the folders superseded by a compaction. They can be expired once no reader predates it."""
        all_folders = [
            version.folder
            for version in self._loads.committed + self._compactions().committed
        ]
        live_folders = set(self._live_folders())
        return [folder for folder in all_folders if folder not in live_folders]

    def _compactions(self) -> VersionLog:
        """Return the compaction log. Each version is labelled with the number of loads it covers."""
        return VersionLog(self._spark, f"{self._path}/compacted")

    def _live_folders(self) -> list[str]:
        latest_compaction = self._compactions().committed[-1:]
        uncompacted_loads = self._loads.committed[
            int(latest_compaction[0].label) if latest_compaction else 0 :
        ]
        return [version.folder for version in latest_compaction + uncompacted_loads]

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._empty
        df = self._spark.read.schema(self._empty.schema).parquet(*folders)
        return self._merge(df) if len(folders) > 1 else df

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._sort_by) if self._sort_by else df


class UpsertTable(IncrementalTable):
    """An incremental table that upserts by key, keeping the row from the latest load."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        def get_latest_records(df: DataFrame) -> DataFrame:
            latest_row = F.max_by(F.struct(*df.columns), "load_number")
            return df.groupBy(*keys).agg(latest_row.alias("row")).select("row.*")

        super().__init__(spark, path, f"{schema}, load_number int", get_latest_records)

    def apply(self, load_id: str | int, df: DataFrame) -> None:
        super().apply(
            load_id, df.withColumn("load_number", F.lit(len(self._loads.committed)))
        )

    def read(self) -> DataFrame:
        return super().read().drop("load_number")
