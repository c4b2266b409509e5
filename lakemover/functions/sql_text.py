"""Quote and escape data-derived identifiers and literals for safe use in Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quotes, backslashes, control characters, and the dollar sign that starts a Spark SQL variable.
_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")


def quote_identifier(name: str) -> str:
    """Quote an identifier with backticks, doubling any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(value: str) -> str:
    """Return the value as an escaped SQL string literal."""
    return (
        "'"
        + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match.group()):04x}", value)
        + "'"
    )


def settings_sql(clause: str, settings: Mapping[str, str]) -> str:
    """Build a key-value clause such as OPTIONS, or return an empty string if there are no settings."""
    pairs = ", ".join(
        f"{quote_text(key)} = {quote_text(value)}" for key, value in settings.items()
    )
    return f"{clause} ({pairs})" if pairs else ""


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))
