"""A merge-on-read Parquet table with one layer per batch, so write cost scales with batch size."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casetrends.operators.key_filter import split_by_keys
from casetrends.sources.commits import CommitLog
from casetrends.sources.folders import Folder
from casetrends.sources.tables import read_paths

LAYERS_PER_COMPACTION = 8
# In append-only tables, layers of at least this size are excluded from automatic compaction.
SEALED_LAYER_BYTES = 2**30

_PARTITION_COLUMN = "part"
INDEX_FILE = "_layers.json"


@dataclass
class LayeredTable:
    """A table stored as layers, whose names and sizes are listed in the latest commit's index.

    With ``keys``, ``resolve`` deduplicates rows to one current row per key, regardless of input
    order. Reads apply it only to keys that may appear in the smaller layers, so the rest of the
    largest layer is not shuffled. Without keys, the table is append-only.

    Small layers are compacted once enough accumulate, but never with a layer larger than their
    combined size. The layer count and write amplification therefore grow logarithmically with
    table size. Rows with the same ``partition`` value share files, which enables data skipping.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    resolve: Callable[[DataFrame], DataFrame] | None = None
    partition: Column | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._log.count() > 0

    def paths(self) -> list[str]:
        """Return the directories of the active layers, largest first."""
        return [
            f"{self.path}/{name}"
            for name in _sort_by_size_desc(self._index()["layers"])
        ]

    def note(self) -> Mapping | None:
        """Return the metadata committed with the latest append."""
        return self._index()["note"]

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        names = _sort_by_size_desc(self._index()["layers"])
        if not self.keys or len(names) < 2:
            return self._read(names)
        base_df = self._read(names[:1])
        updates_df = self._read(names[1:])
        candidates_df, unchanged_df = split_by_keys(
            base_df, updates_df.select(*self.keys)
        )
        return unchanged_df.union(self._resolved(candidates_df.union(updates_df)))

    def append(
        self, df: DataFrame, metadata: Mapping | None = None, clustered: bool = False
    ) -> None:
        """Commit ``df``, which must have at most one row per key, as a new layer with ``metadata``.

        Set ``clustered`` to skip the shuffle if ``df`` is already partitioned by ``partition``.
        """
        rebalance = bool(self.keys) and not clustered
        index = self._commit(df, self._index() | {"note": metadata}, rebalance)
        layer_sizes = index["layers"]
        candidates = _sort_by_size_desc(layer_sizes)
        if not self.keys:
            candidates = [
                name for name in candidates if layer_sizes[name] < SEALED_LAYER_BYTES
            ]
        while candidates and layer_sizes[candidates[0]] > sum(
            layer_sizes[name] for name in candidates[1:]
        ):
            del candidates[0]
        if len(candidates) >= LAYERS_PER_COMPACTION:
            self._merge(candidates, index)

    def compact(self) -> None:
        """Rewrite the whole table as one layer, so that reads no longer need to deduplicate."""
        index = self._index()
        if len(index["layers"]) > 1:
            self._merge(list(index["layers"]), index)

    def _merge(self, names: list[str], index: dict) -> None:
        remaining_layers = {
            name: size for name, size in index["layers"].items() if name not in names
        }
        merged_df = (
            self._resolved(self._read(names)) if remaining_layers else self.read()
        )
        self._commit(merged_df, index | {"layers": remaining_layers}, rebalance=True)

    def _commit(self, df: DataFrame, index: dict, rebalance: bool) -> dict:
        df, partition_cols = df.select(*self._columns), []
        if self.partition is not None:
            df = df.withColumn(_PARTITION_COLUMN, self.partition)
            partition_cols = [_PARTITION_COLUMN]
        if rebalance:
            df = df.hint("rebalance", *partition_cols)
        with self._log.write() as path:
            df.write.partitionBy(*partition_cols).parquet(path)
            folder = Folder(self.spark, path)
            index = index | {
                "layers": index["layers"] | {path.rpartition("/")[2]: folder.size()}
            }
            folder.create_text(INDEX_FILE, json.dumps(index, indent=1))
        return index

    def _read(self, names: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in names]
        return read_paths(self.spark, paths, self.schema, recursiveFileLookup="true")

    def _resolved(self, df: DataFrame) -> DataFrame:
        return self.resolve(df).select(*self._columns) if self.resolve else df

    def _index(self) -> dict:
        commit_dir = self._log.latest()
        if commit_dir is None:
            return {"layers": {}, "note": None}
        return json.loads(Folder(self.spark, commit_dir).read_text(INDEX_FILE))

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @cached_property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.path)


def _sort_by_size_desc(layer_sizes: Mapping[str, int]) -> list[str]:
    return sorted(layer_sizes, key=layer_sizes.get, reverse=True)
