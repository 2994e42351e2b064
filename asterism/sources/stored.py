"""Tables that are updated exactly once per delivery or micro-batch.

Every write goes to a new subfolder and is committed by an empty marker file of the same name in
``_commits``. A job that fails mid-write therefore leaves the last committed version readable, and
the marker names record which deliveries or micro-batches have been applied. Each folder supports
only one writer at a time. Nothing is ever deleted: see :meth:`StoredTable.superseded_paths`.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from asterism.frames import create_local_frame, measured
from asterism.operators.skew import with_join_hint
from asterism.sources import folders
from asterism.sources.formats import read_files, write_files

# A table up to this size is rewritten by every merge.
SMALL_TABLE_BYTES = 1 << 20
# A larger table is compacted once its pending changes reach this fraction of its size.
MAX_PENDING_SHARE = 0.5

# Commit kinds: a full snapshot, appended rows, or pending changes to merge on read.
_WHOLE = "whole"
_ADDED = "added"
_CHANGES = "changes"


class MergeSpec(NamedTuple):
    """A rule for merging rows with the same ``keys``, using one SQL aggregate per non-key column.

    The result must not depend on how the rows are batched across calls.
    """

    keys: Sequence[str]
    aggregates: dict[str, str]

    def __call__(self, rows: DataFrame) -> DataFrame:
        agg_exprs = (F.expr(sql).alias(name) for name, sql in self.aggregates.items())
        return rows.groupBy(*self.keys).agg(*agg_exprs).select(*rows.columns)

    def into(self, table: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge the stored ``changes`` into ``table``, re-aggregating only the changed keys."""
        changed_keys = measured(changes.select(F.struct(*self.keys).alias("_touched")))
        args = with_join_hint(changed_keys), F.struct(*self.keys) == F.col("_touched")
        return table.join(*args, "anti").union(
            self(table.join(*args, "semi").unionByName(changes))
        )


def upsert_by_max(keys: Sequence[str], *order: str) -> MergeSpec:
    """Build an upsert spec that keeps the greatest row per key, compared by ``order``.

    ``order`` must list every non-key column.
    """
    return MergeSpec(
        keys, {name: f"max(struct({', '.join(order)})).{name}" for name in order}
    )


class _Commit(NamedTuple):
    path: str
    kind: str
    label: int | None


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with a commit log, stored in ``folder``.

    Writes take a ``label``, such as a delivery number, as an idempotency key: a write whose label
    is already committed is a no-op and returns ``False``. Only :meth:`merge` needs ``combine``; it
    is stored with the changes, so readers need not supply it. With ``lookup_col``, files are sorted
    and indexed so that lookups on that column can skip unrelated data.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str | None = None
    combine: MergeSpec | None = None
    lookup_col: str | None = None

    def labels(self) -> list[int]:
        """Return the labels of all committed writes, oldest first."""
        return [commit.label for commit in self._commits() if commit.label is not None]

    def paths(self) -> list[str]:
        """Return the table's active folders: the latest snapshot, then any later commits."""
        return [commit.path for commit in self._current()]

    def superseded_paths(self) -> list[str]:
        """Return obsolete paths, which a retention policy may delete once they have no readers."""
        active = self.paths()
        return [
            commit.path
            for commit in self._commits()
            if active and commit.path < active[0]
        ]

    def read(self, combined: bool = True) -> DataFrame:
        """Read the current table. Before the first write it is empty and requires a ``schema``.

        Callers that aggregate anyway can pass ``combined=False`` to avoid a shuffle, and may then
        get multiple rows per key.
        """
        commits = self._current()
        if not commits:
            return create_local_frame(self.spark, [], self.schema)
        paths = [commit.path for commit in commits]
        change_paths = [commit.path for commit in commits if commit.kind == _CHANGES]
        if not combined or not change_paths:
            return self._read(paths)
        spec = MergeSpec(
            *json.loads(folders.read_text(self.spark, f"{change_paths[-1]}/_combine"))
        )
        return spec.into(self._read(paths[:1]), self._read(paths[1:]))

    def read_label(self, label: int) -> DataFrame:
        """Read the rows written by the commit with this label."""
        (path,) = (commit.path for commit in self._commits() if commit.label == label)
        return self._read([path])

    def replace(self, rows: DataFrame, label: int | None = None) -> bool:
        """Overwrite the table with ``rows``."""
        return self._write(rows, label, _WHOLE)

    def append(self, rows: DataFrame, label: int | None = None) -> bool:
        """Append ``rows`` to the table."""
        return self._write(rows, label, _ADDED)

    def merge(self, changes: DataFrame, label: int) -> bool:
        """Merge ``changes``, which must have the table's columns, into the table.

        Rewriting a large table for each small delivery would dominate the runtime, so its changes
        are stored separately and merged on read until they are large enough to justify compaction.
        """
        if self.combine is None:
            raise ValueError("merging needs a rule to combine rows by")
        paths = self.paths()
        if not paths:
            return self.replace(self.combine(changes), label)
        base_size, *pending_sizes = (
            folders.size_in_bytes(self.spark, path) for path in paths
        )
        if (
            base_size > SMALL_TABLE_BYTES
            and sum(pending_sizes) < MAX_PENDING_SHARE * base_size
        ):
            return self._write(self.combine(changes), label, _CHANGES)
        return self.replace(self.combine(self._read(paths).unionByName(changes)), label)

    def _read(self, paths: list[str]) -> DataFrame:
        return read_files(self.spark, paths, "parquet", self.schema)

    def _write(self, rows: DataFrame, label: int | None, kind: str) -> bool:
        commits = self._commits()
        if label is not None and any(commit.label == label for commit in commits):
            return False
        tag = "run" if label is None else label
        name = f"{len(commits) + 1:08d}_{kind}_{tag}_{uuid.uuid4().hex[:8]}"
        write_files(rows, f"{self.folder}/{name}", "parquet", self.lookup_col)
        if kind == _CHANGES:
            spec_json = json.dumps(self.combine)
            folders.write_text(self.spark, f"{self.folder}/{name}/_combine", spec_json)
        folders.create_marker(self.spark, f"{self.folder}/_commits/{name}")
        return True

    def _current(self) -> list[_Commit]:
        commits = self._commits()
        start = max(
            (i for i, commit in enumerate(commits) if commit.kind == _WHOLE), default=0
        )
        return commits[start:]

    def _commits(self) -> list[_Commit]:
        commits = []
        for name in folders.list_names(self.spark, f"{self.folder}/_commits"):
            _, kind, tag, _ = name.split("_")
            label = None if tag == "run" else int(tag)
            commits.append(_Commit(f"{self.folder}/{name}", kind, label))
        return commits
