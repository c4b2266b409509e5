"""Catalog names and storage paths for each migrated source database.

    <db>              the lake database     <root>/<db>/generation-<token>/<table>-<token>/
    <db>_ext          views over the lake   no files
    <db>_mng          the managed copy      <managed root>/<db>_mng/...
    <db>__quarantine  quarantined rows      <root>/<db>__quarantine/...
    <db>__staging     unpublished releases  <managed root>/<db>__staging/...

If a source name could collide with another (e.g. `sales_mng` or a non-ASCII name), `<db>` includes a hash.
Run logs and journals are stored in `<root>/job-state/`, and streaming tables in their schema's `streams/` folder.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from lakemover import storage
from lakemover.errors import ProtectedData
from lakemover.functions import names
from lakemover.functions.sql_text import quote_identifier, quote_text
from lakemover.tables.table import Table, get_database_location

_PURPOSE_PREFIX = "lakemover: "


@dataclass(frozen=True)
class Namespace:
    """A database in the session's catalog, with `home` as its expected storage root.

    `purpose` identifies the source database and role, and is stored as the database comment. A
    database tagged with a different purpose is never written to or dropped.
    """

    spark: SparkSession
    name: str
    home: str
    purpose: str

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(quote_identifier(self.name))

    def location(self) -> str:
        return get_database_location(self.spark, self.name)

    def create(self) -> Namespace:
        """Create the database if it does not exist."""
        if self.exists():
            self.require_same_purpose()
        else:
            path = storage.reserve_folder(self.spark, self.home, "generation")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.name)}"
                f" COMMENT {quote_text(self.purpose)} LOCATION {quote_text(path)}"
            )
        return self

    def require_same_purpose(self) -> None:
        """Raise `ProtectedData` if the existing database was created for another source database or role."""
        stored_purpose = (
            self.spark.catalog.getDatabase(quote_identifier(self.name)).description
            or ""
        )
        if (
            stored_purpose.startswith(_PURPOSE_PREFIX)
            and stored_purpose != self.purpose
        ):
            raise ProtectedData(
                f"{self.name} is taken as the {stored_purpose.removeprefix(_PURPOSE_PREFIX)}"
            )

    def table(self, name: str) -> Table:
        """Return the target table for a source table name."""
        return Table(self.spark, self.name, names.lake_name(name))

    def tables(self) -> list[Table]:
        """Return the tables and views sorted by name, or an empty list if the database does not exist."""
        table_rows = (
            self.spark.sql(f"SHOW TABLES IN {quote_identifier(self.name)}").collect()
            if self.exists()
            else []
        )
        table_names = sorted(row.tableName for row in table_rows if not row.isTemporary)
        return [Table(self.spark, self.name, name) for name in table_names]

    def lies_at_home(self) -> bool:
        """Return whether the existing database's location is under `home`."""
        return storage.is_within(self.spark, self.location(), self.home)

    def drop(self) -> None:
        """Drop the database and all its tables. See `drop_namespaces`."""
        drop_namespaces([self])


def drop_namespaces(namespaces: Iterable[Namespace]) -> None:
    """Drop databases and their tables. Drop nothing if any has another purpose, is outside `home` or is protected.

    Files written by this process are deleted with their database. DROP DATABASE would also delete files
    from an earlier process, so for those databases only the catalog entries of the tables are dropped.
    `lakemover.lake.housekeeping.unused_folders` lists the orphaned files for their owner to clean up.
    """
    existing = [namespace for namespace in namespaces if namespace.exists()]
    for namespace in existing:
        namespace.require_same_purpose()
        if not namespace.lies_at_home():
            raise ProtectedData(
                f"{namespace.name} lies at {namespace.location()}, outside {namespace.home}"
            )
        for table in namespace.tables():
            table.require_droppable()
    for namespace in existing:
        if storage.is_owned_folder(namespace.spark, namespace.location()):
            namespace.spark.sql(
                f"DROP DATABASE {quote_identifier(namespace.name)} CASCADE"
            )
        else:
            for table in namespace.tables():
                table.drop()


@dataclass(frozen=True)
class Lake:
    """A lake root and its schemas.

    `managed_root` places the managed copies on separate storage. `prefix` is prepended to every database
    name so that a trial run can share a catalog with the production migration.
    """

    spark: SparkSession
    root: str
    managed_root: str | None = None
    prefix: str = ""

    def database(self, database: str) -> Namespace:
        return self._namespace(self.root, database, "lake database", "")

    def external(self, database: str) -> Namespace:
        return self._namespace(
            self.root, database, "external schema", names.EXTERNAL_SUFFIX
        )

    def managed(self, database: str) -> Namespace:
        return self._namespace(
            self.managed_root or self.root,
            database,
            "managed schema",
            names.MANAGED_SUFFIX,
        )

    def quarantine(self, database: str) -> Namespace:
        return self._namespace(
            self.root, database, "quarantine", names.QUARANTINE_SUFFIX
        )

    def staging(self, database: str) -> Namespace:
        return self._namespace(
            self.managed_root or self.root,
            database,
            "staging schema",
            names.STAGING_SUFFIX,
        )

    def schemas(self, database: str) -> list[Namespace]:
        """Return the lake database and its external, managed, quarantine and staging schemas."""
        return [
            factory(database)
            for factory in (
                self.database,
                self.external,
                self.managed,
                self.quarantine,
                self.staging,
            )
        ]

    def state_folder(self, *parts: str) -> str:
        """Return a path for job state that persists between runs and is unaffected by resets."""
        return storage.join_path(self.root, "job-state", *parts)

    def _namespace(self, root: str, database: str, role: str, suffix: str) -> Namespace:
        name = (
            names.lake_name(self.prefix) + names.lake_database_name(database) + suffix
        )
        purpose = f"{_PURPOSE_PREFIX}{role} of {database.lower()!a}"
        return Namespace(self.spark, name, storage.join_path(root, name), purpose)
