"""Map source identifiers to lake identifiers."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes appended to a lake database name to form its external and managed schema names.
EXTERNAL_SUFFIX = "_ext"
MANAGED_SUFFIX = "_mng"

# Suffixes for internal schemas. Database names containing a double underscore get a hash suffix, so cannot collide.
QUARANTINE_SUFFIX = "__quarantine"
STAGING_SUFFIX = "__staging"

_UNSAFE_CHARACTER = "[^A-Za-z0-9_]"


def lake_name(name: str) -> str:
    """Return a catalog-safe table name: lowercase, with special characters replaced by underscores.

    Non-ASCII names also get a hash suffix, since sanitizing may preserve little more than their length.
    """
    return _sanitize_name(name) if name.isascii() else _with_hash_suffix(name)


def lake_database_name(name: str) -> str:
    """Return a lake database name whose schemas are unique to the source database name, ignoring case."""
    sanitized = _sanitize_name(name)
    is_safe = (
        sanitized == name.lower()
        and "__" not in sanitized
        and not sanitized.endswith((EXTERNAL_SUFFIX, MANAGED_SUFFIX))
    )
    return sanitized if is_safe else _with_hash_suffix(name)


def lake_name_expr(name: Column | str) -> Column:
    """Sanitize a column of names without adding a hash suffix, so that collisions can be detected."""
    return F.lower(F.regexp_replace(name, _UNSAFE_CHARACTER, "_"))


def external_schema_expr(database: Column | str) -> Column:
    """Return the warehouse's external schema name for a source database's lake tables."""
    return F.concat(F.lower(database), F.lit(EXTERNAL_SUFFIX))


def deduplicate_names(names: Iterable[str | None]) -> list[str]:
    """Fill in missing names and suffix case-insensitive duplicates with their position."""
    seen: dict[str, str] = {}
    for position, name in enumerate(names, start=1):
        candidate = name or f"unnamed_{position}"
        while candidate.lower() in seen:
            candidate = f"{candidate}_{position}"
        seen[candidate.lower()] = candidate
    return list(seen.values())


def _sanitize_name(name: str) -> str:
    return re.sub(_UNSAFE_CHARACTER, "_", name.lower())


def _with_hash_suffix(name: str) -> str:
    # Readers skip folders whose names start with an underscore.
    return f"{_sanitize_name(name).lstrip('_') or 'x'}__{hashlib.sha256(name.lower().encode()).hexdigest()[:10]}"
