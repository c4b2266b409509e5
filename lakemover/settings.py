"""Load source and warehouse settings from JSON files, keeping secrets off the command line.

A database:  {"kind": "postgresql", "host": "db.example.org:5432", "database": "bank",
              "user": "migrator", "password_variable": "SOURCE_PASSWORD", "connections": 8}
A folder:    {"kind": "folder", "path": "/data/trade", "database": "trade"}
An extract:  {"kind": "extract", "path": "/data/bank"}

For a database, `kind` is one of `lakemover.sources.dialects.DIALECTS` and `password_variable` names the
environment variable that holds the password. A source may also set `split_by`, which maps table names to
split columns. A warehouse may also set `role` (used to read the lake), `attach_statement` and `text_size`.
"""

from __future__ import annotations

import json
import os
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from lakemover.sources.base import Source
from lakemover.sources.connection import Connection
from lakemover.sources.folder import Extract, FolderSource
from lakemover.sources.jdbc import JdbcSource
from lakemover.warehouse.pulling import warehouse_at
from lakemover.warehouse.remote import RemoteWarehouse


def load_source(spark: SparkSession, path: str) -> Source:
    """Build a source from a JSON settings file."""
    settings = _read_settings(path)
    if settings["kind"] == "folder":
        return FolderSource(spark, settings["path"], settings["database"])
    if settings["kind"] == "extract":
        return Extract(spark, settings["path"])
    return JdbcSource(
        spark,
        _build_connection(settings),
        **_select_settings(settings, "connections", "split_by"),
    )


def load_warehouse(path: str) -> RemoteWarehouse:
    """Build a warehouse client from a JSON settings file."""
    settings = _read_settings(path)
    options = _select_settings(
        settings, "role", "connections", "attach_statement", "text_size"
    )
    return warehouse_at(_build_connection(settings), **options)


def _read_settings(path: str) -> dict[str, Any]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _select_settings(settings: dict[str, Any], *keys: str) -> dict[str, Any]:
    return {key: settings[key] for key in keys if key in settings}


def _build_connection(settings: dict[str, Any]) -> Connection:
    password = (
        os.environ[settings["password_variable"]]
        if "password_variable" in settings
        else None
    )
    host = settings.get("host", "")
    user = settings.get("user")
    return Connection.to(settings["kind"], host, settings["database"], user, password)
