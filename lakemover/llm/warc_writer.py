"""Write pages as ZIP packages of indexed WARC records, using the WACZ layout."""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemover import storage
from lakemover.llm import warc_records
from lakemover.llm.tasks import Columns, map_partitions
from lakemover.llm.zip_directory import resolve_filesystem
from lakemover.operators.frames import stage
from lakemover.operators.joins import join_lookup

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Limit the records per package, because its index is sorted in memory.
_MAX_RECORDS = 200_000


def write_packages(
    pages_df: DataFrame,
    base_path: str,
    min_revisit_bytes: int = 0,
    package_bytes: int = 1 << 30,
    compression: int = 1,
) -> DataFrame:
    """Write one record per `(page_id, url, html)` to a new folder under `base_path`; return `(package, records)`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id` is written as the response
    and the rest as revisit records without a payload. Rows tied for the lowest ID, and rows with a null ID,
    are all written as responses. Null html becomes an empty payload, and a null URL becomes `about:blank`.
    Other columns are ignored.

    Each task attempt uses unique file names, and only packages from successful attempts are returned.
    Read the returned paths instead of listing the folder, which may contain orphan files from lost executors.
    """
    spark = pages_df.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        payload.alias("payload"),
        # Deduplicate on SHA-256, because published SHA-1 collisions do appear in crawls.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    staged_duplicates = stage(
        captures_df.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("latest"))
        .filter("original < latest")
        .drop("latest")
    )
    original_id = F.when(F.col("page_id") > F.col("original"), F.col("original"))
    records_df = join_lookup(
        captures_df, staged_duplicates.rows, ["content"], "left"
    ).select(
        "page_id",
        "url",
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.octet_length("payload").alias("size"),
        original_id.alias("original"),
        F.when(original_id.isNull(), F.col("payload"))
        .otherwise(F.lit(b""))
        .alias("payload"),
    )
    folder = storage.reserve_folder(spark, base_path, "packages")
    storage.make_folder(spark, folder)
    warc_date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = _PackageWriter(folder, warc_date, package_bytes, compression)
    staged_manifest = stage(
        map_partitions(records_df, writer.write_all, "package string, records long")
    )
    staged_duplicates.discard()
    return staged_manifest.rows


@dataclass(frozen=True)
class _PackageWriter:
    folder: str
    date: str
    package_bytes: int
    compression: int

    def write_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pages = (
            page
            for batch in batches
            for page in zip(*[column.to_pylist() for column in batch.columns])
        )
        for first_page in pages:
            path = storage.join_path(self.folder, f"{uuid.uuid4().hex}.wacz")
            yield {
                "package": [path],
                "records": [
                    self._write(path, islice(chain([first_page], pages), _MAX_RECORDS))
                ],
            }

    def _write(self, path: str, pages: Iterator[tuple]) -> int:
        file_system, fs_path = resolve_filesystem(path)
        timestamp = "".join(filter(str.isdigit, self.date))
        filename = _ARCHIVE.rpartition("/")[2]
        index_lines = []
        archive_size = 0
        checksum = hashlib.sha256()
        with file_system.open_output_stream(
            fs_path, None, 1 << 20
        ) as file, zipfile.ZipFile(file, "w") as package:
            with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
                for page_id, url, *payload_fields in pages:
                    record = self._record(page_id, url, *payload_fields)
                    location = {
                        "filename": filename,
                        "offset": archive_size,
                        "length": len(record),
                    }
                    index_lines.append(
                        warc_records.format_index_line(url, timestamp, **location)
                    )
                    archive_size += archive.write(record)
                    checksum.update(record)
                    if archive_size >= self.package_bytes:
                        break
            index = "".join(sorted(index_lines)).encode()
            package.writestr(_INDEX, index)
            members = [
                (_ARCHIVE, archive_size, checksum),
                (_INDEX, len(index), hashlib.sha256(index)),
            ]
            resources = [
                {
                    "name": name.rpartition("/")[2],
                    "path": name,
                    "bytes": length,
                    "hash": f"sha256:{sha.hexdigest()}",
                }
                for name, length, sha in members
            ]
            package.writestr(
                "datapackage.json",
                json.dumps({"profile": "data-package", "resources": resources}),
            )
        return len(index_lines)

    def _record(
        self,
        page_id: int | None,
        url: str,
        sha1: bytes,
        size: int,
        original_id: int | None,
        payload: bytes,
    ):
        digest = base64.b32encode(sha1).decode()
        is_revisit = original_id is not None
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": self._record_id(page_id, digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": warc_records.escape_url(url),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": (
                self._record_id(original_id, digest) if is_revisit else None
            ),
            warc_records.PAGE_ID_FIELD: page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        return warc_records.format_record(
            fields, _HTTP_HEADER_TEMPLATE % size + payload, self.compression
        )

    def _record_id(self, page_id: int | None, digest: str) -> str:
        """Build a record ID, deterministic for a non-null `page_id` so revisits in other tasks can derive it."""
        name = f"{self.folder}/{page_id}/{digest}"
        return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
