"""Column helpers shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII whitespace characters that delimit words.
WHITESPACE = r"\x20\x09-\x0D"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text on whitespace into an array of words."""
    return F.array_remove(F.split(text, f"[{WHITESPACE}]+"), "")


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(f"[^{WHITESPACE}]")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Used directly in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


class PassthroughColumns:
    """Temporarily renames the columns that an operator does not use, to avoid name collisions."""

    def __init__(self, df: DataFrame, *input_cols: str):
        self._names = df.columns
        self._inner = [
            name if name.lower() in input_cols else f"_carried_{i}"
            for i, name in enumerate(df.columns)
        ]
        # Skip no-op renames, which would prevent Spark from reusing identical shuffles of the DataFrame.
        self.rows = df if self._inner == self._names else df.toDF(*self._inner)

    def restore(self, df: DataFrame, /, **result_cols: Column) -> DataFrame:
        """Restore the original columns and append `result_cols`, replacing same-named columns in place."""
        original_cols = [
            result_cols.pop(name.lower(), F.col(alias))
            for name, alias in zip(self._names, self._inner)
        ]
        # Rename after the select, so a result expression cannot resolve to a passthrough column's restored name.
        return df.select(*original_cols, *result_cols.values()).toDF(
            *self._names, *result_cols
        )
