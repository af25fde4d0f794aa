"""Versioned Parquet tables that support upserts and running totals."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from textmood.operators.frames import broadcast_if_small, create_empty_df
from textmood.operators.ranking import top_k
from textmood.sources.files import (
    CreatedFolderTracker,
    is_complete,
    list_names,
    write_table,
)

COMPACTION_THRESHOLD = 16

_FULL, _CHANGES = "full", "changes"
_VERSION_NAME_PATTERN = re.compile(rf"(\d+)-({_FULL}|{_CHANGES})")


class KeyedTable:
    """A merge-on-read table with one row per key, stored as versioned folders.

    Each version is either a full snapshot or a delta of the rows changed since the previous version.
    Upsert cost therefore scales with the size of the delta, readers never see a partial upsert, and an
    interrupted writer can retry the same version. When more than ``compact_after`` deltas accumulate,
    they are compacted into a new snapshot. Concurrent writers are not supported.

    ``part`` is an optional expression that maps each key to one of a fixed number of partitions,
    enabling partition pruning on key lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
        part: Column | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._empty = create_empty_df(spark, schema)
        self._keys = list(keys)
        self._compact_after = compact_after
        self._part = part
        self._own = CreatedFolderTracker(spark)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        versions = self._live_versions(None)
        return versions[-1][0] + 1 if versions else 0

    def read(
        self, before: int | None = None, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``, optionally limited to ``partitions``."""
        snapshot_df, *delta_dfs = [
            self._scan(*version, partitions) for version in self._live_versions(before)
        ] or [self._empty]
        return self._combine(snapshot_df, delta_dfs) if delta_dfs else snapshot_df

    def matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return rows whose key is in the materialized ``keys_df``. A small one is broadcast to avoid a shuffle."""
        partitions = (
            None
            if self._part is None
            else [part for (part,) in keys_df.select(self._part).distinct().collect()]
        )
        return self.read(before, partitions).join(
            broadcast_if_small(keys_df.select(*self._keys)), self._keys, "left_semi"
        )

    def superseded(self) -> list[str]:
        """List folders that are safe to delete because neither readers nor a retry of the latest version need them.

        A writer deletes only the folders it created. The table's owner must clean up those from earlier runs.
        """
        retained = self._live_versions(self.next_version() - 1)
        return [
            self._folder(*version)
            for version in self._all_versions()
            if retained and version < retained[0]
        ]

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents by writing ``df`` as a full snapshot."""
        version = self.next_version() if version is None else version
        self._write(df, version, _FULL)
        for folder in self.superseded():
            self._own.release(folder)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert rows, replacing existing rows with the same key. Keys must be unique within ``df``."""
        version = self.next_version() if version is None else version
        prior_versions = self._live_versions(version)
        self._write(df, version, _CHANGES if prior_versions else _FULL)
        if len(prior_versions) > self._compact_after:
            self.replace(
                self._combine(self.read(version), [self._scan(version, _CHANGES)]),
                version,
            )

    def _combine(
        self, snapshot_df: DataFrame, delta_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        """Return the latest row for each key. Only the deltas are sorted; the snapshot is filtered by anti join."""
        changes_df = reduce(
            DataFrame.union,
            [df.withColumn("_part", lit(i)) for i, df in enumerate(delta_dfs)],
        )
        latest_df = top_k(changes_df, self._keys, [desc("_part")], 1)
        return (
            snapshot_df.join(changes_df, self._keys, "left_anti")
            .select(*snapshot_df.columns)
            .union(latest_df.select(*snapshot_df.columns))
        )

    def _folder(self, version: int, kind: str) -> str:
        return f"{self._path}/{version:08d}-{kind}"

    def _scan(
        self, version: int, kind: str, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        reader = self._spark.read.schema(f"{self._empty.schema.toDDL()}, part int")
        df = reader.parquet(self._folder(version, kind))
        return (
            df if partitions is None else df.filter(col("part").isin(partitions))
        ).drop("part")

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        folder = self._folder(version, kind)
        df = df.to(self._empty.schema)
        self._own.claim(folder)
        if self._part is None:
            write_table(df, folder)
        else:
            write_table(df.withColumn("part", self._part), folder, by=["part"])

    def _all_versions(self) -> list[tuple[int, str]]:
        matches = (
            _VERSION_NAME_PATTERN.fullmatch(name)
            for name in list_names(self._spark, self._path)
        )
        return sorted((int(match[1]), match[2]) for match in matches if match)

    def _live_versions(self, before: int | None) -> list[tuple[int, str]]:
        """Return the latest committed snapshot and the committed deltas after it, oldest first."""
        live_versions = []
        for version, kind in reversed(self._all_versions()):
            if (before is None or version < before) and is_complete(
                self._spark, self._folder(version, kind)
            ):
                live_versions.append((version, kind))
                if kind == _FULL:
                    break
        return live_versions[::-1]


class TotalsTable(KeyedTable):
    """A keyed table of running totals, where an upsert increments the existing values for each key."""

    def _combine(
        self, snapshot_df: DataFrame, delta_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in snapshot_df.columns
            if name not in self._keys
        ]
        return (
            reduce(DataFrame.union, delta_dfs, snapshot_df)
            .groupBy(*self._keys)
            .agg(*sums)
            .select(*snapshot_df.columns)
        )
