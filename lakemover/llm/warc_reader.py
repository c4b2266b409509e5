"""Read ZIP-packaged web archives, such as WACZ, using only range reads.

Reading has three steps, each exposed as a DataFrame: the members of each package, its index entries, and
the records those entries reference. Filter the entries (by URL, for example) to fetch only the matching
records. Packages can be on any storage supported by both Spark and PyArrow. A corrupt package fails the
job with an error that includes its path.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemover.llm import warc_records
from lakemover.llm.tasks import Columns, map_partitions
from lakemover.llm.zip_directory import (
    DEFLATED,
    STORED,
    InvalidArchiveError,
    ZipMember,
    resolve_filesystem,
    read_members,
)
from lakemover.operators.frames import stage
from lakemover.operators.joins import join_lookup, get_shuffle_partitions

# Records are partitioned by start offset into ranges of this size, so a large package is split across tasks.
RANGE_BYTES = 4 << 20

# Requested records separated by at most this many bytes are fetched in a single read.
_MAX_GAP_BYTES = 256 << 10
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")

_MEMBER_SCHEMA = "package string, name string, method int, start long, size long"
_INDEX_ENTRY_SCHEMA = "package string, start long, length long, url string"
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, refers_to_record string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def find_packages(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list matching file paths in a `package` column, without opening the files."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    return files_df.select(F.col("path").alias("package"))


def list_members(packages_df: DataFrame) -> DataFrame:
    """Return the byte range of each ZIP member as `(package, name, method, start, size)`."""
    return map_partitions(
        _repartition_packages(packages_df),
        lambda batches: _columns(_iter_members(batches), _MEMBER_SCHEMA),
        _MEMBER_SCHEMA,
    )


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return `(package, start, length, url)` for each record, where `start` is its offset in the package.

    Archives that no index references are scanned once for record offsets, so their records are not missed.
    """
    return map_partitions(
        _repartition_packages(packages_df),
        lambda batches: _columns(_iter_index_entries(batches), _INDEX_ENTRY_SCHEMA),
        _INDEX_ENTRY_SCHEMA,
    )


def read_records(entries_df: DataFrame) -> DataFrame:
    """Fetch the record for each index entry as stored, computing the size and digest of its payload."""
    ranges_df = entries_df.select(
        "package",
        F.floor(F.col("start") / RANGE_BYTES).alias("range"),
        "start",
        "length",
    )
    partitioned_df = ranges_df.repartition(
        get_shuffle_partitions(entries_df.sparkSession), "package", "range"
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions("package", "start"),
        _fetch_records,
        _RECORD_SCHEMA,
    )


def read_pages(packages_df: DataFrame, with_payload: bool = True) -> DataFrame:
    """Return one row per response or revisit record, resolving each revisit to its original response's payload.

    The columns are `page_id, payload_bytes, payload_digest, record_type, refers_to, url`, plus `payload` if
    `with_payload` is set. `refers_to` is the original response's `page_id`. If that response is not in any
    package, the revisit's resolved columns are null. Null paths are skipped and duplicate paths are read once.
    """
    payload_cols = ["payload_bytes", "payload_digest", *["payload"] * with_payload]
    raw_df = read_records(read_index(packages_df))
    records_df = stage(
        raw_df.select(
            "record_id",
            "record_type",
            "page_id",
            "url",
            "refers_to_record",
            *payload_cols,
        )
    ).rows
    responses_df = records_df.filter(F.col("record_type") == "response")
    originals_df = responses_df.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    ).dropDuplicates(["refers_to_record"])
    revisits_df = records_df.filter(F.col("record_type") == "revisit").drop(
        *payload_cols
    )
    resolved_df = join_lookup(revisits_df, originals_df, ["refers_to_record"], "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id",
        *payload_cols[:2],
        "record_type",
        "refers_to",
        "url",
        *payload_cols[2:],
    )


def _repartition_packages(packages_df: DataFrame) -> DataFrame:
    num_partitions = get_shuffle_partitions(packages_df.sparkSession)
    return (
        packages_df.select("package")
        .dropna()
        .repartition(num_partitions, "package")
        .distinct()
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*[column.to_pylist() for column in batch.columns])
    )


def _columns(rows: Iterable[tuple], schema: str) -> Iterator[Columns]:
    column_names = [field.split()[0] for field in schema.split(", ")]
    return (dict(zip(column_names, zip(*batch))) for batch in batched(rows, 4096))


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    file_system, fs_path = resolve_filesystem(path)
    try:
        with file_system.open_input_file(fs_path) as package:
            yield package
    except (ValueError, zlib.error) as error:
        raise InvalidArchiveError(f"{path}: {error}") from error


def _iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for (path,) in _rows(batches):
        with _open_package(path) as package:
            yield from ((path, *member) for member in read_members(package))


def _iter_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for (path,) in _rows(batches):
        with _open_package(path) as package:
            yield from (
                (path, *location) for location in _iter_record_locations(package)
            )


def _iter_record_locations(
    package: pa.NativeFile,
) -> Iterator[tuple[int, int, str | None]]:
    members = {member.name: member for member in read_members(package)}
    indexes = [
        member for name, member in members.items() if name.endswith(_INDEX_SUFFIXES)
    ]
    unindexed_archives = {
        name: member
        for name, member in members.items()
        if name.endswith(_ARCHIVE_SUFFIXES)
    }
    if not indexes and not unindexed_archives:
        raise InvalidArchiveError("The package has neither an index nor an archive")
    lines = (line for index in indexes for line in _iter_index_lines(package, index))
    for entry in filter(None, map(warc_records.parse_index_line, lines)):
        archive = members.get(f"archive/{entry['filename']}") or members.get(
            entry["filename"]
        )
        offset = int(entry["offset"])
        length = int(entry["length"])
        if not archive or archive.method != STORED or offset + length > archive.size:
            raise InvalidArchiveError(
                f"{entry['filename']} is absent, compressed by ZIP, or shorter than indexed"
            )
        unindexed_archives.pop(archive.name, None)
        yield archive.start + offset, length, entry.get("url")
    for archive in unindexed_archives.values():
        if archive.method != STORED:
            raise InvalidArchiveError(f"{archive.name} is compressed by ZIP")
        stream = pa.BufferedInputStream(
            package.get_stream(archive.start, archive.size), RANGE_BYTES
        )
        for offset, length, url in warc_records.scan_records(io.BufferedReader(stream)):
            yield archive.start + offset, length, url


def _iter_index_lines(package: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the lines of an index, which may be ZIP-deflated, gzipped (single or multi-member), or both."""
    if member.method not in (STORED, DEFLATED):
        raise InvalidArchiveError(
            f"{member.name} is compressed by the unknown method {member.method}"
        )
    end = member.start + member.size
    chunks = (
        package.read_at(min(RANGE_BYTES, end - pos), pos)
        for pos in range(member.start, end, RANGE_BYTES)
    )
    chunks = _inflate(chunks, -zlib.MAX_WBITS) if member.method == DEFLATED else chunks
    chunks = (
        _inflate(chunks, warc_records.GZIP_WBITS)
        if member.name.endswith(".gz")
        else chunks
    )
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(wbits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise InvalidArchiveError("An index is cut short")


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for path, entries in groupby(_rows(batches), itemgetter(0)):
        with _open_package(path) as package:
            for spans in _coalesce_read_ranges(entries):
                base_offset = spans[0][0]
                buffer = package.read_at(
                    max(end for _, end in spans) - base_offset, base_offset
                )
                yield from _columns(
                    (
                        _record(buffer[start - base_offset : end - base_offset])
                        for start, end in spans
                    ),
                    _RECORD_SCHEMA,
                )


def _coalesce_read_ranges(entries: Iterable[tuple]) -> Iterator[list[tuple[int, int]]]:
    """Group sorted entries into lists of `(start, end)` spans that can be fetched in a single read."""
    for _, range_entries in groupby(entries, itemgetter(1)):
        spans = []
        for _, _, start, length in range_entries:
            if spans and start - spans[-1][1] > _MAX_GAP_BYTES:
                yield spans
                spans = []
            spans.append((start, start + length))
        yield spans


def _record(raw_record: bytes) -> tuple:
    fields, payload = warc_records.parse_record(raw_record)
    page_id = fields.get(warc_records.PAGE_ID_FIELD.lower())
    return (
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        int(page_id) if page_id else None,
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-refers-to"),
        len(payload),
        warc_records.payload_digest(payload),
        payload,
    )
