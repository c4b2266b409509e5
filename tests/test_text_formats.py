"""Tests for delimited and quoted text: lossless round trips, quarantining and legacy lake parsing rules."""

from __future__ import annotations

import gzip
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemover import DelimitedText, QuotedText
from lakemover.functions.sql_text import quote_text
from lakemover.functions.text_fields import UnsupportedColumns
from lakemover.functions.type_profiles import convert_schema
from lakemover.lake.quarantine import REASON_COLUMN, load_text_table
from lakemover.lake.text_tables import (
    TextTable,
    decode_lines,
    read_text_lines,
    register_text_lines,
)
from lakemover.operators.frames import create_local_dataframe
from lakemover.session import persistent_session
from lakemover.warehouse.external import attach_table
from tests.awkward_bank import TEXTS
from tests.support import assert_same_rows, bag, local_files, session_settings

ALL_TYPES_SCHEMA = (
    "`a b` string, s smallint, n bigint, f float, d double, m decimal(38,10), ok boolean, day date,"
    " wall timestamp_ntz, instant timestamp"
)
BOUNDARY_ROWS = [
    (
        "x",
        -32768,
        -(2**63),
        0.1,
        1.25e7,
        Decimal("1E-10"),
        True,
        date(1, 1, 1),
        datetime(2024, 3, 10, 2, 30),
        None,
    ),
    (
        "",
        1,
        2**63 - 1,
        3e38,
        5e-324,
        Decimal("-" + "9" * 28 + "." + "9" * 10),
        False,
        date.max,
        datetime.max,
        None,
    ),
    (*[None] * 9, datetime(2024, 6, 1, 0, 0, 0, 1, UTC)),
]
FORMATS = [
    DelimitedText(),
    DelimitedText("|"),
    DelimitedText("\t", "NULL"),
    QuotedText(),
]

texts = st.lists(
    st.none() | st.text(',"\\\r\n\x01\x00 \tN#é😀\ufeff', max_size=5), max_size=60
)
few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def table(lake):
    return lake.database("db").create().table("t")


@pytest.fixture
def quarantine(lake):
    return lake.quarantine("db").create().table("t")


@pytest.mark.parametrize("file_format", FORMATS)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_all_types_round_trip_through_text(
    spark, frame, lake, table, file_format, ansi
):
    with session_settings(
        spark,
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": ansi,
        },
    ):
        df = frame(ALL_TYPES_SCHEMA, *BOUNDARY_ROWS)
        table.save(df, file_format=file_format, recount=True)
        assert_same_rows(attach_table(lake, "db", "t").read(), df)


@few_examples
@given(values=texts)
@example(values=[*TEXTS, "\ufeffmark", "\x00nul", '"\x00'])
@example(values=["\ufeffmark"])
def test_quoted_text_round_trips_arbitrary_strings(frame, table, values):
    for df in (
        frame("a string, b string", *zip(values, values[::-1])),
        frame("a string", *zip(values)),
    ):
        table.save(df, "overwrite", QuotedText(), recount=True)
        assert_same_rows(table.read(), df)


def test_quoted_text_quotes_only_where_needed(frame, table):
    df = frame(
        "a string, b string, c string, d string, e string",
        ("plain", 'a "b", c', "", None, "\\N"),
    )
    table.save(df, file_format=QuotedText(compression="none"))
    assert [path.read_text() for path in local_files(table)] == [
        'plain,"a ""b"", c","",,\\N\n'
    ]


@few_examples
@given(values=texts)
@example(values=TEXTS)
@example(values=["\ufeffmark"])
def test_delimited_text_loads_or_quarantines_every_row(
    frame, lake, table, quarantine, values
):
    df = frame("a string, n int", *[(value, i) for i, value in enumerate(values)])
    counts = load_text_table(
        df, table, quarantine, DelimitedText(","), mode="overwrite"
    )
    assert_same_rows(
        attach_table(lake, "db", "t")
        .read()
        .union(quarantine.read().drop(REASON_COLUMN)),
        df,
    )
    assert counts == (table.read().count(), quarantine.read().count())


def test_quarantined_rows_preserve_source_types_and_include_reason(
    frame, table, quarantine
):
    unsafe_rows = [
        ("a,b", *BOUNDARY_ROWS[0][1:]),
        ("a\rb", *BOUNDARY_ROWS[1][1:]),
        ("\\N", *BOUNDARY_ROWS[2][1:]),
    ]
    df = frame(
        ALL_TYPES_SCHEMA,
        *unsafe_rows,
        (None, None, None, float("nan"), float("-inf"), *[None] * 5),
    )
    assert load_text_table(df, table, quarantine, DelimitedText(","), "legacy") == (
        0,
        4,
    )
    assert_same_rows(quarantine.read().drop(REASON_COLUMN), df)
    assert {reason for (reason,) in bag(quarantine.read().select(REASON_COLUMN))} == {
        "a b holds the delimiter",
        "a b holds a line break",
        "a b is the null marker",
        "f is not a finite number",
    }


def test_later_timestamp_in_dst_overlap_is_quarantined(spark, frame, table, quarantine):
    earlier, later = (datetime(2024, 11, 3, hour, 30, tzinfo=UTC) for hour in (5, 6))
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert load_text_table(
            frame("at timestamp", (earlier,), (later,)), table, quarantine
        ) == (1, 1)
    assert bag(quarantine.read().select("at")) == {(later,): 1}


def test_unsafe_row_fails_write_without_quarantine(frame, table):
    with pytest.raises(Exception, match="a holds a line break"):
        table.save(frame("a string", ("x\ny",)), file_format=DelimitedText())
    assert not table.exists()


@pytest.mark.parametrize("delimiter", ["", "-", "1", "\n", "\\", ",,"])
def test_invalid_delimiter_is_rejected(spark, table, delimiter):
    with pytest.raises(ValueError, match="delimiter"):
        table.save(spark.range(1), file_format=DelimitedText(delimiter))


def test_legacy_profile_reports_unsupported_binary_and_nested_columns(frame):
    with pytest.raises(UnsupportedColumns, match="image:binary, tags:array<int>"):
        convert_schema(frame("id int, image binary, tags array<int>"), "legacy")


def test_ragged_lines_are_read_without_failing(frame):
    # Synthetic test data with deliberately malformed lines.
    cases = {
        "1,a,b,2": (1, "a", None),
        "2,null,null": (2, "null", None),
        "3": (3, None, None),
        "4,,5": (4, "", 5),
        "5,\\N,\\N": (5, None, None),
        '6,"q",1': (6, '"q"', 1),
    }
    schema = "id int, v string, n int"
    lines_df = frame("line string", *zip(cases))
    assert_same_rows(
        decode_lines(lines_df, StructType.fromDDL(schema), ",", keep=()),
        frame(schema, *cases.values()),
    )
    assert (2, None, None) in bag(
        decode_lines(lines_df, StructType.fromDDL(schema), ",", ["null"], keep=())
    )


def test_string_literals_round_trip_through_sql(spark):
    values = [text for text in TEXTS if text is not None]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(quote_text, values))}").first())
        == values
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    root = tmp_path / "old lake"
    content = [f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 500)]
    (root / "db" / "a+b é").mkdir(parents=True)
    (root / "db" / "a+b é" / "plain").write_text("\n".join(content) + "\n")
    (root / "db" / "packed.gz").write_bytes(gzip.compress(b"first\nsecond\n"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = bag(read_text_lines(spark, str(root)))
    expected = [
        ("db/a+b é", "plain", line_no, line)
        for line_no, line in enumerate(content, start=1)
    ]
    assert lines == dict.fromkeys(
        [*expected, ("db", "packed.gz", 1, "first"), ("db", "packed.gz", 2, "second")],
        1,
    )


def test_registering_many_tables_scans_input_once(spark, frame, lake):
    tables = [
        TextTable(f"f{i}", "db", f"t{i}", f"t{i}", ",", StructType.fromDDL("n int"))
        for i in range(50)
    ]
    rows_scanned = spark.sparkContext.accumulator(0)
    folder_udf = F.udf(
        lambda row_id: rows_scanned.add(1) or f"f{row_id % 49}"
    ).asNondeterministic()
    register_text_lines(
        lake,
        tables,
        spark.range(98).select(
            folder_udf("id").alias("folder"), F.expr("string(id) line")
        ),
    )
    assert bag(attach_table(lake, "db", "t3").read()) == {(3,): 1, (52,): 1}
    assert attach_table(lake, "db", "t49").read().isEmpty() and rows_scanned.value == 98


def test_text_table_exposes_data_columns_in_persistent_catalog(spark, lake):
    lake = replace(lake, spark=persistent_session(spark))
    df = create_local_dataframe(
        lake.spark, BOUNDARY_ROWS, ALL_TYPES_SCHEMA.replace("`a b`", "Ab")
    )
    table = lake.database("db").table("t")
    lake.database("db").create()
    for _ in range(2):
        table.save(df, "overwrite", DelimitedText("|", "NULL"), recount=True)
    assert table.read().dtypes == df.dtypes[:7] + [
        (name, "string") for name in df.columns[7:]
    ]
    assert (
        "LazySimpleSerDe"
        in lake.spark.sql(f"SHOW CREATE TABLE {table.sql_name} AS SERDE").first()[0]
    )
    assert_same_rows(attach_table(lake, "db", "t").read(), df)
