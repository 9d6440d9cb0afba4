"""Access to a job's source tables, independent of where they are stored."""

import re
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from viewrec import schemas
from viewrec.schemas import Table
from viewrec.sources.store import IncompleteStoreError, Store


@dataclass(frozen=True)
class Sources:
    """A job's source tables, each loaded lazily and validated against its declared schema.

    `model_settings` describes the model in the two factor tables, as recorded by `FactorModel.save`.
    """

    spark: SparkSession
    open_table: Callable[[Table], DataFrame]
    model_settings: dict[str, Any] = field(
        default_factory=lambda: {"components": schemas.STORED_COMPONENTS}
    )

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Self:
        """Create sources that read `<folder>/<table name>.parquet`, which may be a file or a folder."""
        return cls(
            spark, lambda table: spark.read.parquet(f"{folder}/{table.name}.parquet")
        )

    @classmethod
    def from_store(cls, store: Store) -> Self:
        """Create sources from tables stored by an upstream job, such as a database extract."""
        return cls(store.spark, lambda table: store.read(table.name)).preferring(store)

    def replacing(self, overrides: dict[str, DataFrame]) -> Self:
        """Return a copy with the named tables overridden by the given DataFrames."""

        def open_table(table: Table) -> DataFrame:
            return (
                overrides[table.name]
                if table.name in overrides
                else self.open_table(table)
            )

        return replace(self, open_table=open_table)

    def preferring(self, store: Store) -> Self:
        """Return a copy in which the tables in `store`, such as an extract or a trained model, take precedence."""
        overrides = {
            table.name: store.read(table.name)
            for table in schemas.TABLES
            if table.name in store
        }
        if not overrides:
            raise IncompleteStoreError(f"{store.root} holds no committed source table")
        return replace(
            self.replacing(overrides),
            model_settings=store.state.get("model", self.model_settings),
        )

    def converting(self) -> Self:
        """Return a copy that casts columns with mismatched types instead of rejecting them."""
        return replace(
            self, open_table=lambda table: table.convert(self.open_table(table))
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table, raising `SchemaError` on a missing column or type mismatch."""
        return table.conform(self.open_table(table))

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query that references source tables by name, leaving no temporary views in the session."""
        tokens = set(re.findall(r"\w+", query.lower()))
        referenced_tables = {
            table.name: self.read(table)
            for table in schemas.TABLES
            if table.name in tokens
        }
        if not referenced_tables:
            return self.spark.sql(query)
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
        )
        escaped_query = (
            query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        )
        return self.spark.sql(f"WITH {ctes} ({escaped_query}\n)", **referenced_tables)

    @cached_property
    def watches(self) -> DataFrame:
        """The watch log: one row per viewing."""
        return self.read(schemas.WATCHES)

    @cached_property
    def clicks(self) -> DataFrame:
        """The click log: one row per programme page view."""
        return self.read(schemas.CLICKS)

    @cached_property
    def catalog(self) -> DataFrame:
        """The programme catalogue."""
        return self.read(schemas.CATALOG)

    @cached_property
    def subscribers(self) -> DataFrame:
        """The subscriber list."""
        return self.read(schemas.SUBSCRIBERS)

    @cached_property
    def watch_lines(self) -> DataFrame:
        """Late-arriving watch records, delivered as raw text lines."""
        return self.read(schemas.WATCH_LINES)

    @cached_property
    def genre_patches(self) -> DataFrame:
        """Editors' corrections to the catalogue's genres."""
        return self.read(schemas.GENRE_PATCHES)

    @cached_property
    def subscriber_factors(self) -> DataFrame:
        """The stored model's latent factors for subscribers."""
        return self.read(schemas.SUBSCRIBER_FACTORS)

    @cached_property
    def program_factors(self) -> DataFrame:
        """The stored model's latent factors for programmes."""
        return self.read(schemas.PROGRAM_FACTORS)
