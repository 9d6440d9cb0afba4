"""Stored tables with one row per non-null key, maintained through batch upserts."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrec.sources.store import Segment, Store

MAX_SEGMENTS = 8


@dataclass(frozen=True)
class KeyedTable(ABC):
    """Base class for a stored table that supports upserts by key."""

    store: Store
    name: str
    key: list[str]

    @property
    def exists(self) -> bool:
        """Whether the table has been committed to the store."""
        return self.name in self.store

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current row for each key."""

    @abstractmethod
    def upsert(self, df: DataFrame, **state: Any) -> None:
        """Update existing keys and insert new ones, scanning `df` once, and record `state` in the same commit."""


@dataclass(frozen=True)
class AggregateTable(KeyedTable):
    """A table rewritten on each upsert by merging new and stored rows with one aggregate function per column."""

    combine: dict[str, Callable[[str], Column]]

    def read(self) -> DataFrame:
        return self.store.read(self.name)

    def upsert(self, df: DataFrame, **state: Any) -> None:
        df = df.select(*self.key, *self.combine)
        if self.exists:
            df = self.read().unionByName(df)
        totals = df.groupBy(self.key).agg(
            *(agg_fn(column).alias(column) for column, agg_fn in self.combine.items())
        )
        change = self.store.change()
        change.replace(self.name, totals)
        change.commit(**state)


def _is_below_compaction_threshold(segments: Sequence[Segment]) -> bool:
    """Return whether the update segments total less than half the size of the base segment."""
    base, *updates = segments
    return 2 * sum(segment.size for segment in updates) < base.size


class LatestRowTable(KeyedTable):
    """A merge-on-read table. Upserts write only the new rows, which suits small, frequent updates to a large table.

    The table consists of a base segment followed by update segments. Reads return the latest row for each key.
    """

    def read(self) -> DataFrame:
        return self._newest(self.store.segments(self.name))

    def upsert(self, df: DataFrame, **state: Any) -> None:
        change = self.store.change()
        change.append(self.name, df)
        change.commit(**state)
        if len(self.store.segments(self.name)) > MAX_SEGMENTS:
            self._fold()

    def _fold(self) -> None:
        """Compact the updates into one segment, merging them into the base only once they reach half its size."""
        segments = self.store.segments(self.name)
        num_retained = 1 if _is_below_compaction_threshold(segments) else 0
        change = self.store.change()
        change.replace(
            self.name,
            self._newest(segments[num_retained:]),
            keep=segments[:num_retained],
        )
        change.commit()

    def _newest(self, segments: Sequence[Segment]) -> DataFrame:
        """Merge `segments`, keeping the latest row for each key.

        Small updates use an anti join, so Spark can broadcast their keys instead of shuffling the base.
        Large updates shuffle the base anyway, so all segments are scanned once and shuffled together.
        """
        if len(segments) <= 1:
            return self.store.read(self.name, segments)
        base, *updates = (self.store.read(self.name, [segment]) for segment in segments)
        versioned_updates = (
            df.withColumn("update", F.lit(version))
            for version, df in enumerate(updates, 1)
        )
        changes = reduce(DataFrame.unionByName, versioned_updates)
        value_columns = [column for column in base.columns if column not in self.key]
        if not _is_below_compaction_threshold(segments):
            df = base.withColumn("update", F.lit(0)).unionByName(changes)
            return (
                df.withColumn("_current", self._is_current())
                .filter("_current")
                .select(*self.key, *value_columns)
            )
        latest_values = (
            F.max_by(column, "update").alias(column) for column in value_columns
        )
        return base.join(changes, self.key, "left_anti").unionByName(
            changes.groupBy(self.key).agg(*latest_values)
        )

    def _is_current(self) -> Column:
        """Match the latest row per key, plus base rows (`update` 0) whose key has no updates or contains a null."""
        latest_first = Window.partitionBy(self.key).orderBy(F.desc("update"))
        is_latest = F.row_number().over(latest_first) == 1
        never_updated = F.max("update").over(latest_first) == 0
        has_null_key = reduce(or_, map(F.isnull, self.key))
        return is_latest | ((F.col("update") == 0) & (never_updated | has_null_key))
