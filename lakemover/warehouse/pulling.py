"""A remote warehouse that reads directly from the lake, so loads send no rows over the connection."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakemover import storage
from lakemover.errors import validate_count
from lakemover.operators.frames import create_local_dataframe
from lakemover.sources.connection import Connection
from lakemover.sources.dialects import quote_identifier, quote_literal
from lakemover.tables import Lake, Table
from lakemover.warehouse.remote import RemoteWarehouse

_REPORT_COLUMNS = "schema_name string, table_name string, column_names string, row_count long, null_cells long"


@dataclass(frozen=True, kw_only=True)
class PullBasedWarehouse(RemoteWarehouse):
    """A warehouse that attaches lake databases with an access `role` and copies the tables its catalog lists.

    Lake tables must be registered in a persistent catalog that the warehouse can access.
    """

    role: str

    @property
    def reads_lake(self) -> bool:
        return True

    def attach(self, lake: Lake, database: str, concurrency: int = 4) -> list[str]:
        self.prepare(lake, database)
        schema = quote_literal(lake.external(database).name)
        rows = self.connection.fetch(
            lake.spark,
            self.connection.dialect.external_tables_query.format(schema=schema),
        )
        return sorted({name for (name,) in rows})

    def prepare(self, lake: Lake, database: str) -> None:
        attach_sql = self.connection.dialect.attach_lake.format(
            external=quote_identifier(lake.external(database).name),
            lake=quote_literal(lake.database(database).create().name),
            role=quote_literal(self.role),
        )
        # External schemas cannot be created inside a transaction, so execute each statement separately.
        for statement in (
            attach_sql,
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(lake.managed(database).name)}",
        ):
            self.connection.execute(lake.spark, statement)

    def copy(
        self, source: Table, target: Table, expected_rows: int | None = None
    ) -> int:
        staging_table = Table(
            target.spark, target.database, f"draft_{storage.unique_token()}"
        )
        self.connection.execute(
            staging_table.spark,
            f"CREATE TABLE {self._name(staging_table)} AS SELECT * FROM {self._name(source)}",
        )
        try:
            row_count = self.count(staging_table)
            validate_count(
                f"The warehouse's copy of {source.name}", row_count, expected_rows
            )
            self._put_in_place(staging_table, target)
        except Exception:
            self.connection.execute(
                staging_table.spark, f"DROP TABLE {self._name(staging_table)}"
            )
            raise
        return row_count

    def count(self, target: Table) -> int:
        return self._count_values(target)[0]

    def describe(self, lake: Lake, tables: Iterable[tuple[str, str]]) -> DataFrame:
        """Query the warehouse for the column names, row count and null count of each managed `(database, table)`."""
        report = []
        for database, name in sorted(tables):
            table = lake.managed(database).table(name)
            columns = [
                column.name
                for column in self.connection.columns(
                    lake.spark, table.database, table.name
                )
            ]
            row_count, *non_null_counts = self._count_values(table, *columns)
            report.append(
                (
                    table.database,
                    table.name,
                    ",".join(columns),
                    row_count,
                    row_count * len(columns) - sum(non_null_counts),
                )
            )
        return create_local_dataframe(lake.spark, report, _REPORT_COLUMNS)

    def _count_values(self, table: Table, *columns: str) -> list[int]:
        count_exprs = ", ".join(
            f"COUNT({expr})" for expr in ["*", *map(quote_identifier, columns)]
        )
        return list(
            map(
                int,
                self.connection.fetch(
                    table.spark, f"SELECT {count_exprs} FROM {self._name(table)}"
                )[0],
            )
        )


def warehouse_at(
    connection: Connection, role: str | None = None, **settings
) -> RemoteWarehouse:
    """Return a pull-based warehouse if the connection's dialect can read the lake, otherwise a push-based one."""
    if not connection.dialect.attach_lake:
        return RemoteWarehouse(connection, **settings)
    if not role:
        raise ValueError(
            "This warehouse reads the lake by itself, and needs the role under which it may"
        )
    return PullBasedWarehouse(connection, role=role, **settings)
