"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00\x1c\x85\xa0   not\xa0blank",
    "Ünïcödé İ ß ΣΑΣ 漢字 😀 é J̌",
    "line\r\nline\r\n\nline",
    "12 34 !!",
]

# Force shuffle joins and multi-partition results, as on a cluster.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class TextGenerator(random.Random):
    """Seeded generator of random words with a negligible chance of duplicates."""

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices("bcdfgklmnprstaeiouäé", k=self.randint(5, 9)))
            for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, words: list[str], num_edits: int) -> list[str]:
        """Return a copy of `words` with `num_edits` random substitutions, insertions or deletions."""
        words = list(words)
        for _ in range(num_edits):
            index, (num_removed, num_added) = self.randrange(len(words)), self.choice(
                [(1, 1), (0, 1), (1, 0)]
            )
            words[index : index + num_removed] = self.words(num_added)
        return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def find_component_roots(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def index_by_id(df) -> dict:
    """Collect a DataFrame into a dict of rows keyed by the first column."""
    return {row[0]: row for row in df.collect()}
