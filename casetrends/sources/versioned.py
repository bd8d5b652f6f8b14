"""A small, versioned Parquet table with atomic upserts."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, struct
from pyspark.sql.types import StructType

from casetrends.sources.commits import CommitLog
from casetrends.sources.folders import Folder
from casetrends.sources.tables import read_paths
from casetrends.workspace import materialize

_PARTITION_COLUMN = "part"
INDEX_FILE = "_partitions.json"

# Takes the existing rows and incoming changes for a set of keys and returns the merged rows.
Resolver = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass
class VersionedTable:
    """A copy-on-write table that replaces multiple partitions atomically.

    Each write is one commit containing the affected partitions and a small index that maps every
    partition to its commit. Readers see the previous snapshot until the commit completes, so an
    interrupted write is safe to retry.

    ``partition`` is a non-null date or number derived from a row's key. Affected partitions are
    rewritten in full, which suits tables at country and date grain. For tables that grow with the
    number of provinces, use :class:`casetrends.sources.layered.LayeredTable`.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: Column

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return self._log.count() > 0

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the active partition folders. Unreferenced ones in older commits may be deleted."""
        return [
            f"{self.path}/{commit}/{_PARTITION_COLUMN}={partition}"
            for partition, commit in self._index().items()
            if partitions is None or partition in partitions
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits do not affect it."""
        return read_paths(self.spark, self.paths(partitions), self.schema)

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        resolve: Resolver = lambda _, new_df: new_df,
    ) -> None:
        """Replace the rows for each key in ``changes_df``, by default with the incoming rows."""
        with self._log.write() as commit_path:
            index = self._index()
            if index:
                output_df = self._rewritten(materialize(changes_df), keys, resolve)
            else:
                output_df = self._in_few_files(resolve(self.read(), changes_df))
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(commit_path)

            folder = Folder(self.spark, commit_path)
            for name in folder.names(f"{_PARTITION_COLUMN}=*"):
                index[name.removeprefix(f"{_PARTITION_COLUMN}=")] = (
                    commit_path.rpartition("/")[2]
                )
            folder.create_text(INDEX_FILE, json.dumps(index, indent=1))

    def _rewritten(
        self, changes_df: DataFrame, keys: Sequence[str], resolve: Resolver
    ) -> DataFrame:
        """Return the full contents of the affected partitions with the changes applied."""
        partitions = changes_df.agg(
            collect_set(self.partition).cast("array<string>")
        ).first()[0]
        existing_df = self.read(set(partitions))
        keys_df = changes_df.select(*keys)
        unchanged_df = filter_by_keys(existing_df, keys_df, "left_anti")
        merged_df = resolve(
            filter_by_keys(existing_df, keys_df, "left_semi"), changes_df
        ).select(*unchanged_df.columns)
        return self._in_few_files(unchanged_df.union(merged_df))

    def _in_few_files(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition column. Spark coalesces small partitions and splits large ones."""
        columns = StructType.fromDDL(self.schema).names
        return df.select(*columns, self.partition.alias(_PARTITION_COLUMN)).hint(
            "rebalance", _PARTITION_COLUMN
        )

    def _index(self) -> dict[str, str]:
        latest = self._log.latest()
        return (
            json.loads(Folder(self.spark, latest).read_text(INDEX_FILE))
            if latest
            else {}
        )

    @cached_property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.path)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys_df``."""
    join_key = struct(*keys_df.columns).alias("_key")
    return (
        df.select("*", join_key)
        .join(keys_df.select(join_key), "_key", how)
        .drop("_key")
    )
