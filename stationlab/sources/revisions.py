"""A Parquet table versioned by numbered revisions, so interrupted writes cannot corrupt it."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from stationlab.sources import files

METADATA_COLUMNS = ("_revision", "_present")


class _RevisionFolder(NamedTuple):
    """A directory holding the merged result of revisions ``first`` through ``last``."""

    first: int
    last: int
    path: str


class VersionedTable:
    """A table stored as revisions, each either a full snapshot or a delta of changed rows.

    A revision is committed once Spark writes its ``_SUCCESS`` marker, and rewriting it is a no-op.
    Using a stream's batch ID as the revision therefore gives exactly-once writes. Reads
    deduplicate by key, keeping the latest revision or the row that ranks highest by ``precedence``.

    Cost scales with the changed rows, not the table size. Compaction is tiered: every
    ``compact_every`` upserts are merged, then every ``compact_every`` of those merges, and so on.
    With ``partition``, a numeric expression over the keys, reads by key use partition pruning.

    A writer deletes only the superseded directories that it wrote; those from earlier runs are left
    to the storage retention policy. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        precedence: Sequence[str] = (),
        compact_every: int = 8,
        partition: Column | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.compact_every = compact_every
        self.partition = partition
        self._root = f"{folder}/revisions"
        self._own = files.FolderTracker(spark)

    def last_revision(self) -> int:
        """Return the latest committed revision number, or -1 if there is none."""
        return next((rev_dir.last for rev_dir in self._newest_first()), -1)

    def exists(self) -> bool:
        """Return whether any revision has been committed."""
        return files.is_folder(self.spark, self.folder) and self.has(0)

    def has(self, revision: int) -> bool:
        """Return whether ``revision`` is already committed."""
        return revision <= self.last_revision()

    def replace(self, df: DataFrame, revision: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from its current contents."""
        self._write(df, revision, is_whole=True)

    def append(self, df: DataFrame, revision: int | None = None) -> None:
        """Append rows to a table without keys."""
        self.upsert(df, revision)

    def upsert(
        self, df: DataFrame, revision: int | None = None, present: Column | None = None
    ) -> None:
        """Insert or replace rows, one per key. Keys whose row fails ``present`` are deleted."""
        revision_count, span = self._write(df, revision, present=present) + 1, 1
        while revision_count % (span * self.compact_every) == 0:
            span *= self.compact_every
        if (
            span > 1
            and len(
                recent_dirs := [
                    d for d in self._live() if d.first >= revision_count - span
                ]
            )
            > 1
        ):
            compacted_df = self._resolved(
                self._scan([rev_dir.path for rev_dir in recent_dirs])
            )
            self._retire_superseded()
            self._store(compacted_df, recent_dirs[0].last, recent_dirs[-1].first)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching`` on its key columns."""
        active_paths = [rev_dir.path for rev_dir in self._live()]
        if not active_paths:
            raise FileNotFoundError(f"No revision of {self.folder} has been completed.")
        df = self._scan(
            active_paths
            if matching is None
            else self._partitions_of(matching, active_paths)
        )
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").select(df.columns)
        if len(active_paths) > 1:
            df = self._resolved(df)
        return (
            df.filter("_present").drop(*METADATA_COLUMNS)
            if self._layout["keys"]
            else df
        )

    def changes(self, revision: int) -> DataFrame:
        """Return the rows written by ``revision``, which must be the latest upsert or append."""
        *_, delta_dir = self._newest_first(revision)
        return self._scan([delta_dir.path]).drop(*METADATA_COLUMNS)

    @cached_property
    def _layout(self) -> dict:
        """The schema, keys and precedence saved by the writer, so readers need not specify them."""
        return json.loads(
            files.read_text_if_exists(self.spark, f"{self._root}/_LAYOUT")
        )

    def _newest_first(
        self, end_revision: int | None = None
    ) -> Iterator[_RevisionFolder]:
        prefix = "" if end_revision is None else f"{end_revision:012d}"
        for name in files.list_names(self.spark, self._root, prefix):
            last, preceding_count = map(int, name.split("-")[:2])
            if files.is_complete(self.spark, f"{self._root}/{name}"):
                yield _RevisionFolder(
                    last - preceding_count, last, f"{self._root}/{name}"
                )

    def _live(self) -> list[_RevisionFolder]:
        """Return the minimal set of directories that covers all revisions, newest first."""
        active_dirs = []
        rev_dir = next(self._newest_first(), None)
        while rev_dir:
            active_dirs.append(rev_dir)
            rev_dir = (
                next(self._newest_first(rev_dir.first - 1)) if rev_dir.first else None
            )
        return active_dirs

    def _partitions_of(self, keys_df: DataFrame, paths: list[str]) -> list[str]:
        if self.partition is None:
            return paths
        partition_names = {
            f"part={row[0]}"
            for row in keys_df.select(self.partition).distinct().collect()
        }
        return [
            f"{p}/{n}"
            for p in paths
            for n in files.list_names(self.spark, p)
            if n in partition_names
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(self._layout["schema"]))
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _resolved(self, df: DataFrame) -> DataFrame:
        keys = self._layout["keys"]
        precedence = self._layout["precedence"]
        if not keys:
            return df
        sort_key = struct(*precedence, "_revision") if precedence else "_revision"
        agg_exprs = [
            max_by(name, sort_key).alias(name)
            for name in df.columns
            if name not in keys
        ]
        return df.groupBy(keys).agg(*agg_exprs).select(df.columns)

    def _retire_superseded(self) -> None:
        """Delete this writer's superseded directories.

        Call this before superseding more, so readers of the previous snapshot can finish.
        """
        self._own.remove_all_but([rev_dir.path for rev_dir in self._live()])

    def _write(
        self,
        df: DataFrame,
        revision: int | None,
        is_whole: bool = False,
        present: Column | None = None,
    ) -> int:
        """Write a revision unless it is already committed, and return the latest revision number."""
        last_committed = self.last_revision()
        revision = last_committed + 1 if revision is None else revision
        if revision <= last_committed:
            return last_committed
        if self.keys:
            df = df.withColumn("_revision", lit(revision).cast("long"))
            df = df.withColumn("_present", lit(True) if present is None else present)
        if last_committed < 0:
            layout = {"keys": self.keys, "precedence": self.precedence}
            layout["schema"] = df.schema.jsonValue()
            files.write_text_atomic(
                self.spark, f"{self._root}/_LAYOUT", json.dumps(layout)
            )
        elif is_whole:
            self._retire_superseded()
        self._store(df, revision, 0 if is_whole else last_committed + 1)
        return revision

    def _store(self, df: DataFrame, last: int, first: int) -> None:
        writer = df.write
        if self.partition is not None:
            partitioned_df = df.withColumn("part", self.partition).hint(
                "rebalance", "part"
            )
            writer = partitioned_df.write.partitionBy("part")
        path = self._own.new(self._root, f"{last:012d}-{last - first:012d}")
        writer.options(**files.SUCCESS_MARKER_OPTIONS).parquet(path)
