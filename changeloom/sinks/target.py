"""The target table interface used by the sync, and a folder-backed implementation."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from changeloom.model import TARGET_COLUMNS
from changeloom.operators.merge import (
    combine_changes,
    merge_changes,
    compute_net_changes,
)
from changeloom.rules import NULL_PRESERVING, UpsertRule
from changeloom.sinks.folder import Commit, FolderTable, Part, IdempotencyKey
from changeloom.storage import scratch_scope


class Target(Protocol):
    """A stored table with one row per sample."""

    def exists(self) -> bool:
        """Return whether the table has been loaded."""

    def load(self, df: DataFrame) -> None:
        """Create the table from ``df``."""

    def apply(
        self, writes: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Apply the writes to the table. Replaying the last batch is idempotent."""

    def compact(self) -> None:
        """Compact the table to speed up reads, if that is worth the cost."""

    def read(self) -> DataFrame:
        """Return the table's current rows."""


def ensure_loaded(target: Target, initial_df: DataFrame) -> Target:
    """Return ``target``, loading it from ``initial_df`` if it does not exist yet."""
    if not target.exists():
        target.load(initial_df)
    return target


class FolderTarget:
    """A merge-on-read :class:`Target` backed by a :class:`FolderTable`.

    Each batch is stored as net changes that readers merge with the base rows, so write cost scales
    with the batch size rather than the table size. Once many parts accumulate, the small recent
    ones are compacted into one. Only :meth:`compact` rewrites the base rows.
    """

    MAX_PIECES = 32

    def __init__(
        self, spark: SparkSession, path: str, rule: UpsertRule = NULL_PRESERVING
    ):
        self._table = FolderTable(spark, path)
        self._rule = rule

    def exists(self) -> bool:
        return self._table.exists()

    def load(self, df: DataFrame) -> None:
        self._table.replace(df.select(*TARGET_COLUMNS))

    def apply(
        self, writes: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        write_order = lit(self._table.head().version).cast("bigint")
        with scratch_scope():
            changes = compute_net_changes(writes, self._rule)
            self._table.append(
                changes.withColumn("write_order", write_order), idempotency_key
            )
        parts = self._table.head().appends
        if len(parts) >= self.MAX_PIECES:
            recent_parts = _select_parts_to_compact(parts)
            compacted_df = combine_changes(self._table.read_parts(recent_parts))
            self._table.substitute(
                compacted_df.withColumn("write_order", write_order), recent_parts
            )

    def compact(self) -> None:
        """Merge changes into the base once they reach half its size and the rewrite minimum.

        Batches can still be applied concurrently.
        """
        head = self._table.head()
        if head.is_overgrown():
            self._table.substitute(self._read(head), head.parts)

    def read(self) -> DataFrame:
        return self._read(self._table.head())

    def _read(self, head: Commit) -> DataFrame:
        base_df = self._table.read_parts([head.base]).select(*TARGET_COLUMNS)
        if not head.appends:
            return base_df
        changes = combine_changes(self._table.read_parts(head.appends))
        return merge_changes(base_df, changes).select(*TARGET_COLUMNS)


def _select_parts_to_compact(parts: list[Part]) -> list[Part]:
    """Select the most recent parts for compaction, starting with the last two.

    To limit write amplification, stop before a part that is larger than all later parts combined.
    """
    recent_parts = parts[-2:]
    for part in reversed(parts[:-2]):
        if part.n_rows > sum(later_part.n_rows for later_part in recent_parts):
            break
        recent_parts.insert(0, part)
    return recent_parts
