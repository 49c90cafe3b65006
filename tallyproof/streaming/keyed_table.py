"""A stored table that supports streaming upserts and deletes by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit

from tallyproof.operators.frames import top_n_per_group
from tallyproof.operators.skew import size_aware_join
from tallyproof.sources.store import TableMetadata, Draft, TableStore

COMPACTION_RATIO = 0.25
MIN_MERGES_BEFORE_COMPACTION = 16


class KeyedTable:
    """A merge-on-read table that avoids the cost of a full rewrite on every micro-batch.

    A merge only appends its rows to ``<name>_changes``, and a read applies the latest change for each key to
    ``<name>_base``. Changes are compacted into a new base once they span at least ``min_merges`` merges and reach
    ``COMPACTION_RATIO`` of the base's size in bytes. This bounds write amplification to a constant factor.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        min_merges: int = MIN_MERGES_BEFORE_COMPACTION,
    ):
        self.store = store
        self.name = name
        self.keys = keys
        self.min_merges = min_merges
        self._base = f"{name}_base"
        self._changes = f"{name}_changes"

    @property
    def has_base(self) -> bool:
        """Whether the base table exists."""
        return self.store.has(self._base)

    def extend_base(self, df: DataFrame) -> None:
        """Append rows not yet affected by any merge, such as an initial load, to the base. Duplicate keys are allowed."""
        with self.store.publish() as draft:
            draft.append(self._base, df)

    def merge(
        self, draft: Draft, changes: DataFrame, deletes: Column | None = None
    ) -> DataFrame:
        """Upsert ``changes`` (one row per key), replacing all rows of each key or deleting them where ``deletes`` is true.

        Returns the changes as read back from storage.
        """
        is_deleted = lit(False) if deletes is None else deletes
        versioned_df = changes.withColumns(
            {"_removed": is_deleted, "_version": lit(draft.number)}
        )
        appended_df = draft.append(self._changes, versioned_df)
        if self._is_due(draft.tables[self._changes]):
            draft.replace(self._base, self._with_changes(draft.read(self._changes)))
            draft.clear(self._changes)
        return appended_df.select(*changes.columns)

    def read(self) -> DataFrame:
        """Read the table with all published changes applied."""
        if not self.store.has(self._changes):
            return self.store.read(self._base)
        return self._with_changes(self.store.read(self._changes))

    def _is_due(self, changes_metadata: TableMetadata) -> bool:
        if changes_metadata.writes < self.min_merges:
            return False
        base_bytes = (
            sum(self.store.describe(self._base).parts.values()) if self.has_base else 0
        )
        return sum(changes_metadata.parts.values()) >= COMPACTION_RATIO * base_bytes

    def _with_changes(self, changes: DataFrame) -> DataFrame:
        latest_df = top_n_per_group(
            changes, self.keys, [desc("_version")], 1, "_recency"
        )
        upserts = latest_df.filter("NOT _removed").drop(
            "_removed", "_version", "_recency"
        )
        if not self.has_base:
            return upserts
        changed_keys = latest_df.select(*self.keys)
        unchanged_df = size_aware_join(
            self.store.read(self._base),
            changed_keys,
            self.keys,
            "anti",
            nulls_match=True,
        )
        return unchanged_df.unionByName(upserts.select(*unchanged_df.columns))
