"""A table store with atomic multi-table commits.

Spark's overwrite mode deletes before it writes, so a failure in between loses the table. Instead, each
write goes to a new folder under `<root>/<table>/`, and a small manifest in `<root>/_commits/` then lists
the folders that make up each table. Readers use the latest commit, and nothing is deleted.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewrec.session import run_concurrently
from viewrec.sources import files

logger = logging.getLogger(__name__)

Writer = Callable[[DataFrame, str], None]


class IncompleteStoreError(RuntimeError):
    """Raised when a table was never committed or its files have changed since the commit."""


@dataclass(frozen=True)
class Segment:
    """One data folder of a table. `part` is its partition value if the table is partitioned."""

    path: str
    size: int
    part: int | None = None


def _write_parquet(frame: DataFrame, path: str) -> None:
    frame.write.parquet(path)


class Store:
    """A snapshot of the tables and job state under `root` as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        latest = files.list_names(spark, f"{self.root}/_commits", "*.json", last=1)
        empty_commit = {"version": 0, "state": {}, "tables": {}}
        self._commit = (
            files.read_json(spark, f"{self.root}/_commits/{latest[0]}")
            if latest
            else empty_commit
        )

    def __contains__(self, table: str) -> bool:
        return table in self._commit["tables"]

    @property
    def tables(self) -> list[str]:
        """The names of the committed tables."""
        return sorted(self._commit["tables"])

    @property
    def state(self) -> dict[str, Any]:
        """The job state committed with the tables, such as a cursor or model parameters."""
        return self._commit["state"]

    def segments(self, table: str) -> list[Segment]:
        """Return the table's segments, oldest first, or an empty list if it was never committed."""
        return (
            [Segment(**entry) for entry in self._entry(table)["segments"]]
            if table in self
            else []
        )

    def paths(self, table: str) -> list[str]:
        """Return the full paths of the table's segments, for external readers."""
        return [
            f"{self.root}/{entry['path']}" for entry in self._entry(table)["segments"]
        ]

    def schema(self, table: str) -> StructType:
        """Return the schema the table was written with."""
        return StructType.fromJson(self._entry(table)["schema"])

    def read(self, table: str, segments: Sequence[Segment] | None = None) -> DataFrame:
        """Read a Parquet table, optionally restricted to the given segments."""
        selected_segments = self.segments(table) if segments is None else segments
        paths = [f"{self.root}/{segment.path}" for segment in selected_segments]
        return self.spark.read.schema(self.schema(table)).parquet(*paths)

    def verify(self, tables: Collection[str]) -> None:
        """Raise `IncompleteStoreError` unless all `tables` are committed and their segment sizes match the manifest."""
        for table in tables:
            for path, segment in zip(self.paths(table), self.segments(table)):
                if files.get_folder_size(self.spark, path) != segment.size:
                    raise IncompleteStoreError(
                        f"files of table {table} are missing or changed in {path}"
                    )

    def superseded(self) -> list[str]:
        """List folders unreferenced by the latest commit, for a retention policy to expire while no job is writing."""
        unreferenced = []
        for table in self.tables:
            referenced = {
                segment.path.split("/")[1] for segment in self.segments(table)
            }
            names = files.list_names(self.spark, f"{self.root}/{table}", "v*-*")
            unreferenced += [
                f"{self.root}/{table}/{name}"
                for name in names
                if name not in referenced
            ]
        return unreferenced

    def change(self) -> "Change":
        """Begin a transaction whose writes are invisible to readers until committed."""
        return Change(self)

    def publish(self, tables: dict[str, DataFrame], **state: Any) -> None:
        """Overwrite `tables` concurrently and record `state` in the same commit."""
        change = self.change()
        change.replace_all(tables)
        change.commit(**state)

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self:
            raise IncompleteStoreError(f"{self.root} holds no committed table {table}")
        return self._commit["tables"][table]


class Change:
    """A transaction on a store. Staged writes take effect atomically, and only on commit."""

    def __init__(self, store: Store):
        self.store = store
        self._base = store._commit
        self._version = self._base["version"] + 1
        self._tables: dict[str, dict[str, Any]] = {}

    def replace(
        self,
        table: str,
        frame: DataFrame,
        keep: Sequence[Segment] = (),
        writer: Writer = _write_parquet,
    ) -> None:
        """Replace the table's contents with the existing segments in `keep`, followed by `frame`."""
        folder = self._new_folder(table)
        writer(frame, f"{self.store.root}/{folder}")
        self._stage(table, frame.schema, [*keep, self._segment(folder)])

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """Overwrite multiple tables concurrently."""
        run_concurrently(
            self.store.spark,
            [partial(self.replace, name, frame) for name, frame in tables.items()],
        )

    def read(self, table: str) -> DataFrame:
        """Read a Parquet table staged in this transaction, so other tables can be derived from it before the commit."""
        entry = self._tables[table]
        paths = [
            f"{self.store.root}/{segment['path']}" for segment in entry["segments"]
        ]
        return self.store.spark.read.schema(
            StructType.fromJson(entry["schema"])
        ).parquet(*paths)

    def append(self, table: str, frame: DataFrame) -> None:
        """Append `frame` to the table as a new segment."""
        self.replace(table, frame, keep=self.store.segments(table))

    def replace_parts(
        self, table: str, frame: DataFrame, partition_expr: Column
    ) -> list[int]:
        """Overwrite only the partitions present in `frame` and return their values.

        `partition_expr` must be a non-null integer expression.
        """
        folder = self._new_folder(table)
        path = f"{self.store.root}/{folder}"
        frame.withColumn("part", partition_expr).hint(
            "rebalance", "part"
        ).write.partitionBy("part").parquet(path)
        parts = [
            int(name.removeprefix("part="))
            for name in files.list_names(self.store.spark, path, "part=*")
        ]
        retained = [
            segment
            for segment in self.store.segments(table)
            if segment.part not in parts
        ]
        self._stage(
            table,
            frame.schema,
            retained + [self._segment(f"{folder}/part={part}", part) for part in parts],
        )
        return parts

    def commit(self, **state: Any) -> None:
        """Make the staged writes visible, or raise `FileExistsError` if a concurrent writer committed first."""
        commit = {
            "version": self._version,
            "state": self._base["state"] | state,
            "tables": self._base["tables"] | self._tables,
        }
        path = f"{self.store.root}/_commits/{self._version:010d}.json"
        files.write_json(self.store.spark, path, commit, overwrite=False)
        self.store._commit = commit
        logger.info(
            "committed version %d of %s, writing %s",
            self._version,
            self.store.root,
            sorted(self._tables),
        )

    def _new_folder(self, table: str) -> str:
        return f"{table}/v{self._version}-{uuid4().hex}"

    def _segment(self, folder: str, part: int | None = None) -> Segment:
        return Segment(
            folder,
            files.get_folder_size(self.store.spark, f"{self.store.root}/{folder}"),
            part,
        )

    def _stage(self, table: str, schema: StructType, segments: list[Segment]) -> None:
        self._tables[table] = {
            "schema": schema.jsonValue(),
            "segments": [asdict(segment) for segment in segments],
        }
