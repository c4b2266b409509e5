"""Temporary lakes in the shared folder, for trial runs that do not specify a lake root."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import SparkSession

from lakemover import storage
from lakemover.tables.layout import Lake, drop_namespaces
from lakemover.tables.table import has_persistent_catalog

_lock = threading.Lock()

# Maps each unprefixed database name to its storage root in the last trial run that used it.
_last_root: dict[str, str] = {}


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake with a unique database name prefix to avoid collisions with other jobs."""
    return Lake(
        spark,
        storage.reserve_scratch_folder(spark, "lake"),
        prefix=f"trial_{storage.unique_token()}_",
    )


@contextmanager
def plain_scratch_lake(spark: SparkSession, *databases: str) -> Iterator[Lake]:
    """Yield a new, empty lake that uses unprefixed names for `databases` when it is safe to do so.

    Trial runs hold a lock while using the names, and each drops the databases left by the previous run. If the
    catalog is persistent or a name is otherwise in use, fall back to a prefixed lake from `create_scratch_lake`.
    """
    prefixed_lake = create_scratch_lake(spark)
    unprefixed_lake = replace(prefixed_lake, prefix="")
    namespaces = {
        namespace
        for database in databases
        for namespace in unprefixed_lake.schemas(database)
    }
    with _lock:
        previous_namespaces = [
            replace(namespace, home=_last_root.get(namespace.name, namespace.home))
            for namespace in namespaces
        ]
        if not has_persistent_catalog(spark) and all(
            namespace.lies_at_home()
            for namespace in previous_namespaces
            if namespace.exists()
        ):
            drop_namespaces(previous_namespaces)
            _last_root.update(
                {namespace.name: namespace.home for namespace in namespaces}
            )
            yield unprefixed_lake
        else:
            yield prefixed_lake
