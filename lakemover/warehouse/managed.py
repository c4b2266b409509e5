"""The managed schema `<db>_mng`, which holds warehouse-owned copies that are unaffected by a lake reset."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakemover.errors import TableExists
from lakemover.functions.sql_text import named
from lakemover.reconcile import counts
from lakemover.sources.base import Source
from lakemover.tables import Lake, Namespace, Table
from lakemover.warehouse.external import attach_external_schema

IfExists = Literal["replace", "keep", "error"]


class MaterializationResult(NamedTuple):
    """The action taken on a table (created, replaced or kept), with its current and quarantined row counts."""

    action: str
    row_count: int
    quarantined_rows: int = 0


class Warehouse(ABC):
    """A backend for managed schemas. `Namespace` and `Table` arguments identify objects in the warehouse."""

    @property
    def reads_lake(self) -> bool:
        """Whether the warehouse reads the lake through its own catalog instead of having rows pushed to it."""
        return False

    def attach(self, lake: Lake, database: str, concurrency: int = 4) -> list[str]:
        """Expose a lake database as `<db>_ext`, creating it if needed, and return the table names to copy."""
        return [
            view.name for view in attach_external_schema(lake, database, concurrency)
        ]

    @abstractmethod
    def prepare(self, lake: Lake, database: str) -> None:
        """Create any missing schemas required to load a database."""

    @abstractmethod
    def has_table(self, target: Table) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def copy(
        self, source: Table, target: Table, expected_rows: int | None = None
    ) -> int:
        """Create or replace `target` with a full copy of `source`, and return the number of rows loaded.

        If the count differs from `expected_rows`, the copy fails and any existing table is left unchanged.
        """

    @abstractmethod
    def read(self, target: Table) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def row_counts(self, schema: Namespace) -> DataFrame:
        """Return `(table_name, row_count)` for every table in a schema."""

    def read_as(self, target: Table, schema: StructType) -> DataFrame:
        """Read the table and cast it to the source schema, since the warehouse may return wider types."""
        return self.read(target).select(
            [named(field.name).cast(field.dataType) for field in schema]
        )

    def count(self, target: Table) -> int:
        """Return the table's row count."""
        return self.read(target).count()

    def redact(self, text: str) -> str:
        """Redact this warehouse's credentials from a message."""
        return text


class CatalogWarehouse(Warehouse):
    """A warehouse that stores managed schemas as Parquet tables in the session catalog."""

    def prepare(self, lake: Lake, database: str) -> None:
        lake.managed(database).create()

    def has_table(self, target: Table) -> bool:
        return target.exists()

    def copy(
        self, source: Table, target: Table, expected_rows: int | None = None
    ) -> int:
        return target.save(
            source.read(), "overwrite", recount=True, expected_rows=expected_rows
        )

    def read(self, target: Table) -> DataFrame:
        return target.read()

    def row_counts(self, schema: Namespace) -> DataFrame:
        return counts.row_counts(schema)


def create_managed_schema(
    lake: Lake, database: str, warehouse: Warehouse = CatalogWarehouse()
) -> None:
    """Create `<db>_mng` if it does not exist."""
    warehouse.prepare(lake, database)


def materialize_table(
    lake: Lake,
    database: str,
    table: str,
    if_exists: IfExists = "replace",
    warehouse: Warehouse = CatalogWarehouse(),
    expected_rows: int | None = None,
) -> MaterializationResult:
    """Copy `<db>_ext.<table>` to `<db>_mng.<table>`. `if_exists` controls how an existing target is handled."""
    if if_exists not in ("replace", "keep", "error"):
        raise ValueError(f"Unknown policy {if_exists!r} for an existing table")
    target = lake.managed(database).table(table)
    target_existed = warehouse.has_table(target)
    if target_existed and if_exists == "error":
        raise TableExists(f"{target.database}.{target.name} already exists")
    if target_existed and if_exists == "keep":
        return MaterializationResult("kept", warehouse.count(target))
    row_count = warehouse.copy(
        lake.external(database).table(table), target, expected_rows
    )
    return MaterializationResult("replaced" if target_existed else "created", row_count)


def reconcile_database(
    source: Source, database: str, lake: Lake, warehouse: Warehouse = CatalogWarehouse()
) -> DataFrame:
    """Compare row counts between a source database's base tables and their managed copies."""
    managed_counts_df = warehouse.row_counts(lake.managed(database))
    return counts.compare_counts(
        counts.count_source_rows(source, database), managed_counts_df
    )
