"""The external schema `<db>_ext`, which exposes lake tables as typed views without copying data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from lakemover.operators.concurrency import run_concurrently
from lakemover.operators.frames import create_local_dataframe
from lakemover.tables import Lake, Table


def attach_table(lake: Lake, database: str, table: str) -> Table:
    """Create a view over a lake table. For columnar tables, it reflects later overwrites automatically."""
    lake_table = lake.database(database).table(table)
    view = lake.external(database).create().table(table)
    view.define_view(lake_table.typed_select_sql())
    return view


def attach_external_schema(
    lake: Lake, database: str, concurrency: int = 4
) -> list[Table]:
    """Sync the views in `<db>_ext` with the lake database's tables, creating both schemas if needed."""
    table_names = {table.name for table in lake.database(database).create().tables()}
    external_schema = lake.external(database).create()
    for view in external_schema.tables():
        if view.name not in table_names:
            # Redefine the view first: DROP VIEW resolves its query and would log an error for the missing table.
            view.define_view("SELECT 1 AS gone")
            view.unregister()
    run_concurrently(
        lake.spark,
        [partial(attach_table, lake, database, name) for name in table_names],
        concurrency,
    )
    return external_schema.tables()


def list_external_tables(lake: Lake, database: str) -> DataFrame:
    """Return each `table_name` in `<db>_ext`. This list, not the source's, determines which tables are promoted."""
    return create_local_dataframe(
        lake.spark,
        [(view.name,) for view in lake.external(database).tables()],
        "table_name string",
    )


def scan_external(lake: Lake, database: str, table: str) -> DataFrame:
    """Read a lake table in place through its typed external view."""
    return lake.external(database).table(table).read()
