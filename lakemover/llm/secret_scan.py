"""Incremental secret scanning with a ledger of content-addressed blobs.

Each document version is a blob keyed by the SHA-256 of its text. The ledger records which rule versions
have been applied to each blob, along with their findings. A run scans only the (blob, rule version) pairs
missing from the ledger, then joins the findings back to every row that contains the blob.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemover import storage
from lakemover.functions.sql_text import named
from lakemover.llm.columns import PassthroughColumns, text_or_empty
from lakemover.llm.secret_rules import DEFAULT_RULES, SecretRule
from lakemover.llm.tasks import Columns, make_block_udf, map_blocks
from lakemover.operators.frames import stage
from lakemover.operators.joins import join_lookup

_ENTRY_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule string, start long, end long>>"


@dataclass(frozen=True)
class BlobLedger:
    """An append-only Parquet dataset of scan results. It stores offsets, never the secrets themselves.

    The applied rules and their findings are written in the same row, so an interrupted run cannot mark
    a blob as scanned without recording its findings. Duplicate entries are harmless.
    """

    spark: SparkSession
    folder: str
    rules: Sequence[SecretRule] = DEFAULT_RULES

    def entries(self) -> DataFrame:
        """Return one `(blob, rules, findings)` row per blob scan."""
        storage.make_folder(self.spark, self.folder)
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(self.folder)

    def update(
        self, docs: DataFrame, location_cols: Sequence[str] = ("doc_id",)
    ) -> int:
        """Scan the (blob, rule) pairs for `docs.text` that are not yet in the ledger and return their count.

        `location_cols`, such as a path and a revision, identify where a text occurs. One location is chosen per
        blob and added to the join key, so a blob with millions of copies does not skew the shuffle.
        """
        hashed = docs.select(
            _content_hash().alias("blob"),
            F.hash(*map(named, location_cols)).alias("place"),
            text_or_empty().alias("text"),
        )
        seen = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        missing_rules = F.array_except(self._versions(), F.coalesce("seen", F.array()))
        blobs = (
            hashed.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(seen, "blob", "left")
        )
        pending = stage(
            blobs.select("blob", "place", missing_rules.alias("rules")).filter(
                F.size("rules") > 0
            ),
            pairs=F.sum(F.size("rules")),
        )
        if pending.measures["pairs"]:
            to_scan = hashed.join(pending.rows, ["blob", "place"])
            map_blocks(
                to_scan, partial(_scan_blobs, self.rules), _ENTRY_SCHEMA
            ).write.mode("append").parquet(self.folder)
        pending.discard()
        return pending.measures["pairs"] or 0

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Add a `secrets` column with the current rules' findings for each row's blob; see `scan_secrets`."""
        rank = F.array_position(self._versions(), F.col("rule")).cast("int")
        kind = F.element_at(
            F.array(*[F.lit(rule.kind) for rule in self.rules]), F.col("rank")
        )
        sorted_findings = F.sort_array(
            F.collect_set(F.struct("start", "rank", "end", kind.alias("kind")))
        )
        secrets = F.transform(
            sorted_findings,
            lambda x: F.struct(*[x[name].alias(name) for name in _SECRET_FIELDS]),
        )
        findings = (
            self.entries()
            .select("blob", F.inline("findings"))
            .withColumn("rank", rank)
            .filter("rank > 0")
        )
        secrets_by_blob = stage(
            findings.groupBy("blob").agg(secrets.alias("secrets"))
        ).rows
        passthrough = PassthroughColumns(docs, "text")
        joined = join_lookup(
            passthrough.rows.withColumn("blob", _content_hash()),
            secrets_by_blob,
            ["blob"],
            "left",
        )
        return passthrough.restore(joined, secrets=F.coalesce("secrets", F.array()))

    def _versions(self) -> Column:
        return F.array(*[F.lit(rule.version) for rule in self.rules])


_SECRET_FIELDS = ("kind", "start", "end")


def scan_secrets(
    docs: DataFrame,
    ledger: BlobLedger | None = None,
    location_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add `secrets`, an array of `(kind, start, end)` in code points, to every row of a table or its history.

    Findings are sorted by start offset, then by rule order. If `ledger` is omitted, a new one is created in
    the shared folder. Null text is treated as the empty blob and has no findings. Duplicate rows are kept,
    other columns pass through unchanged (including nulls), and an existing `secrets` column is replaced.
    """
    spark = docs.sparkSession
    ledger = ledger or BlobLedger(
        spark, storage.reserve_scratch_folder(spark, "ledger")
    )
    ledger.update(docs, location_cols)
    return ledger.annotate(docs)


def redact_secrets(
    docs: DataFrame, ledger: BlobLedger | None = None, mark: str = "[REDACTED]"
) -> DataFrame:
    """Replace each contiguous span of secrets in `text` with one `mark`, preserving rows, columns and nulls."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    redact_udf = make_block_udf(
        docs.sparkSession, partial(_redact_block, mark), "text string"
    )
    redacted = redact_udf(F.when(F.size("secrets") > 0, text_or_empty()), "secrets")[
        "text"
    ]
    return passthrough.restore(
        scan_secrets(passthrough.rows, ledger), text=F.coalesce(redacted, "text")
    )


def _content_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))


def _scan_blobs(
    rules: Sequence[SecretRule], blobs: pa.RecordBatch
) -> Iterator[Columns]:
    findings = [[] for _ in range(len(blobs))]
    for rule in rules:
        version = rule.version
        for row in pc.indices_nonzero(
            pc.match_substring_regex(blobs["text"], rule.hint)
        ).to_pylist():
            if version in blobs["rules"][row].as_py():
                findings[row] += [
                    (version, *span) for span in rule.spans(blobs["text"][row].as_py())
                ]
    yield {"blob": blobs["blob"], "rules": blobs["rules"], "findings": findings}


def _redact_block(mark: str, texts: pa.Array, secrets: pa.Array) -> Columns:
    results = [None] * len(texts)
    for row in pc.indices_nonzero(texts.is_valid()).to_pylist():
        text, parts, cursor = texts[row].as_py(), [], 0
        for secret in secrets[row].as_py():
            if secret["start"] > cursor or not parts:
                parts.append(text[cursor : secret["start"]])
            cursor = max(cursor, secret["end"])
        results[row] = mark.join([*parts, text[cursor:]])
    return {"text": results}
