"""Tests for WACZ round trips and for reading archives written by `zipfile`. All pages are synthetic."""

from __future__ import annotations

import gzip
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from lakemover.llm.warc_reader import (
    find_packages,
    list_members,
    read_index,
    read_pages,
    read_records,
)
from lakemover.llm.warc_records import (
    format_record,
    parse_index_line,
    payload_digest,
    scan_records,
)
from lakemover.llm.warc_writer import write_packages
from lakemover.llm.zip_directory import InvalidArchiveError, read_members
from tests.llm.corpus import EDGE_CASE_TEXTS, FORCE_SHUFFLE_SETTINGS, TextGenerator
from tests.support import bag, local_path, session_settings

PAGES_SCHEMA = "page_id long, url string, html string"


def make_zip(
    members: dict[str, bytes], comment: bytes = b"", deflated: str = "indexes/"
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data in members.items():
            package.writestr(
                name,
                data,
                (
                    zipfile.ZIP_DEFLATED
                    if name.startswith(deflated)
                    else zipfile.ZIP_STORED
                ),
            )
    return buffer.getvalue()


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 50])
def test_locates_members_in_zip_and_zip64_central_directories(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {
        "empty": b"",
        "archive/größer": bytes(range(200)),
        "PK": b"PK\x05\x06" * 3,
    }
    content = make_zip(members, comment=b"PK\x05\x06" + bytes(40))
    assert (b"PK\x06\x06" in content) == (zip64_from == 50)
    entries = read_members(pa.BufferReader(content))
    assert {
        entry.name: content[entry.start : entry.start + entry.size] for entry in entries
    } == members


# Deliberately corrupted packages.
@pytest.mark.parametrize(
    "content", [b"", b"no zip", make_zip({"a": b"1"})[:-3], make_zip({"a": b"1"})[5:]]
)
def test_rejects_corrupt_central_directory(content):
    with pytest.raises(InvalidArchiveError):
        list(read_members(pa.BufferReader(content)))


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_round_trip_restores_all_payloads_and_stores_duplicates_once(
    spark, frame, tmp_path, min_bytes
):
    generator = TextGenerator(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generator.text(300_000),
        *["<p>common</p>"] * 1200,
    ]
    rows = [
        *zip(generator.sample(range(-2000, 2000), len(texts)), texts),
        (None, "one"),
        (9000, "twice"),
        (9000, "twice"),
    ]
    first_id_by_payload, expected = {}, Counter()
    for page_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (text or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        is_revisit = page_id not in (None, original_id) and len(payload) >= min_bytes
        record_fields = ("revisit", original_id) if is_revisit else ("response", None)
        expected[
            page_id, len(payload), payload_digest(payload), *record_fields, payload
        ] += 1

    urls = [None, "", "https://www.example.org/a b\r\nWARC-Type: é"]
    pages = frame(
        f"{PAGES_SCHEMA}, payload int",
        *[(page_id, urls[(page_id or 0) % 3], text, 1) for page_id, text in rows],
    ).repartition(3)
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        packages = write_packages(
            pages, str(tmp_path / "with space"), min_bytes, package_bytes=20_000
        )
        assert bag(read_pages(packages.union(packages)).drop("url")) == expected
    assert packages.count() > 8
    for row in packages.collect():
        with zipfile.ZipFile(local_path(row.package)) as package:
            assert package.testzip() is None
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"\r\nWARC-Type: "
                )
                == row.records
            )


def make_third_party_package(index_name: str, deflated: str = "indexes/") -> bytes:
    """Build a package with a plain chunked HTTP record, a corrupt record and, by default, a compressed index."""
    body = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhe\r\n3\r\nllo\r\n0\r\n\r\n"
    header = b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
    records = {
        "a": header % len(body) + body + b"\r\n\r\n",
        "bad": b"\x1f\x8b corrupted",
    }
    lines, offset = [b"!meta 0 {}"], 0
    for url, record in records.items():
        entry = {
            "url": url,
            "filename": "x.warc",
            "offset": str(offset),
            "length": str(len(record)),
        }
        lines.append(b"key 2024 " + json.dumps(entry).encode())
        offset += len(record)
    index = b"".join(
        gzip.compress(line + b"\n") if index_name.endswith(".gz") else line + b"\n"
        for line in lines
    )
    return make_zip(
        {"archive/x.warc": b"".join(records.values()), f"indexes/{index_name}": index},
        deflated=deflated,
    )


@pytest.mark.parametrize("index_name", ["index.cdxj", "index.cdx.gz"])
def test_reads_only_selected_records_from_third_party_package(
    spark, tmp_path, index_name
):
    (tmp_path / "a crawl.wacz").write_bytes(make_third_party_package(index_name))
    packages = find_packages(spark, str(tmp_path))
    compression_methods = dict(
        list_members(packages).select("name", "method").collect()
    )
    assert compression_methods == {
        "archive/x.warc": zipfile.ZIP_STORED,
        f"indexes/{index_name}": zipfile.ZIP_DEFLATED,
    }
    selected_df = read_records(read_index(packages).filter("url = 'a'"))
    assert bag(selected_df.select("payload", "payload_digest")) == {
        (b"hello", "VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N"): 1
    }
    with pytest.raises(Exception, match="a crawl.wacz: A record cannot be read"):
        read_records(read_index(packages)).collect()


def test_rejects_zip_compressed_archive(spark, tmp_path):
    (tmp_path / "a.wacz").write_bytes(
        make_third_party_package("index.cdxj", deflated="archive/")
    )
    with pytest.raises(Exception, match="compressed by ZIP"):
        read_index(find_packages(spark, str(tmp_path))).collect()


def test_reads_classic_cdx_indexes_and_scans_unindexed_archives(spark, tmp_path):
    payloads = {
        "empty": b"",
        "framed": b"\r\n\r\nWARC/1.1\r\n\r\n",
        "long": TextGenerator(2).text(300_000).encode(),
    }
    records = [
        format_record({"WARC-Target-URI": url}, payload, 1)
        for url, payload in payloads.items()
    ]
    cdx_index = f" CDX N b a m s k r M S V g\nkey 2024 empty text/html 200 - - - {len(records[0])} 0 one.warc.gz\n"
    packages = {
        "partly": {
            "archive/one.warc.gz": records[0],
            "archive/all.warc.gz": b"".join(records),
            "i.cdx": cdx_index,
        },
        "plain": {
            "archive/all.warc": gzip.decompress(b"".join(records)),
            "archive/none.warc": b"",
        },
    }
    for name, members in packages.items():
        (tmp_path / f"{name}.wacz").write_bytes(make_zip(members))
    entries = read_index(find_packages(spark, str(tmp_path)))
    expected = Counter([*payloads.items(), *payloads.items(), ("empty", b"")])
    assert bag(read_records(entries.dropna()).select("url", "payload")) == expected


RECORD = b"WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


# Deliberately corrupted archives, plus one with multiple records in a single gzip member.
@pytest.mark.parametrize(
    "content",
    [
        RECORD[:-6],
        RECORD + b"junk",
        gzip.compress(RECORD)[:-3],
        gzip.compress(RECORD * 2),
    ],
    ids=["cut", "junk", "cut gzip", "one gzip member"],
)
def test_scan_rejects_invalid_record_boundaries(content):
    with pytest.raises(InvalidArchiveError):
        list(scan_records(io.BufferedReader(io.BytesIO(content))))


@pytest.mark.parametrize(
    "line",
    [b"key 2024 url text/html 200 - - 0 x.warc", b'key 2024 {"filename": "x.warc"}'],
)
def test_rejects_index_line_without_byte_range(line):
    with pytest.raises(InvalidArchiveError):
        parse_index_line(line)


def test_empty_table(frame, tmp_path):
    assert (
        read_pages(write_packages(frame(PAGES_SCHEMA), str(tmp_path))).collect() == []
    )
    assert read_pages(frame("package string", (None,))).collect() == []
