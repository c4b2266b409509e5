"""The source interface used by all jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

# Catalog object types relevant to a migration.
BASE_TABLE = "T"
VIEW = "V"


class Source(ABC):
    """Base class for a set of databases that supports catalog listing and full table reads."""

    @abstractmethod
    def databases(self) -> DataFrame:
        """Return the database catalog as `(database_name, owner_name)`. May contain duplicates."""

    @abstractmethod
    def tables(self) -> DataFrame:
        """Return the object catalog as `(database_name, table_name, table_kind)`. May contain duplicates.

        A source may add `size_bytes`, and `depends_on` with each object's dependencies as (databasename, tablename).
        """

    @abstractmethod
    def read(self, database: str, table: str) -> DataFrame:
        """Read a full table with its current schema."""

    def tally(self, database: str, table: str) -> DataFrame:
        """Return rows whose `row_count` sums to the table's row count. Sources with count pushdown return one row."""
        return self.read(database, table).select(F.lit(1).alias("row_count"))

    def count_large_objects(self, database: str, table: str, schema: StructType) -> int:
        """Count the large object (LOB) columns of a table read with the given schema."""
        return sum(isinstance(field.dataType, BinaryType) for field in schema)

    @property
    def has_snapshots(self) -> bool:
        """Whether `at_one_moment` avoids blocking writers, so it can be held for an entire import."""
        return False

    def at_one_moment(
        self, database: str, tables: Collection[str]
    ) -> AbstractContextManager[Source]:
        """Return a context manager yielding a source with a consistent point-in-time view of these tables."""
        raise NotImplementedError(
            f"{type(self).__name__} cannot show several tables at one moment"
        )

    def redact(self, text: str) -> str:
        """Redact this source's credentials from a message."""
        return text
