"""A tiny bank extract in which nearly every row is a special case. All of it is made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LEAST, GREATEST = -(2**63), 2**63 - 1

TEXTS = [
    None,
    "",
    " ",
    "null",
    "NULL",
    "\\N",
    " padded  ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "it's",
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends\n\r",
    "last\n",
    "control\x01a",
    "tab\t",
    "back\\slash\\",
    "#hash ${var}",
    "Gebühr 請求 😀",
    "separator\u2028\u0085",
]

# Includes times in New York's DST gap and overlap, and dates that do not exist in the Julian calendar.
TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 30),
    datetime(2024, 11, 3, 1, 30, 0, 250_000),
    datetime(2024, 2, 29, 8, 15, 10, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 11, 10, 1, 30, 0, 250_000),
]
DAYS = [
    date(2024, 2, 29),
    date(2024, 3, 10),
    None,
    date(2024, 11, 3),
    date(9999, 12, 31),
    date(1800, 1, 1),
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        [
            "0.00",
            "0.50",
            "-0.05",
            "1200.00",
            "9999999999999999.99",
            "-1234567890123456.78",
        ],
    ),
]
ACCRUALS = [
    None,
    *map(
        Decimal,
        ["0", "0.0000000123", "123456789012345678901.0123456789", "100", "-0.05"],
    ),
]


def write_extract(
    tables: dict[str, list[tuple]], template_dir: Path, output_dir: Path
) -> str:
    """Write each table in `template_dir` to `output_dir` with the same schema and the given rows, if any."""
    for path in template_dir.glob("*.parquet"):
        schema = pq.read_schema(path)
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in tables.get(path.stem, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / path.name)
    return str(output_dir)


def _pick(values, index):
    return values[index % len(values)]


def _replace_fields(row: tuple, **overrides) -> tuple:
    """Return a copy of `row` with fields replaced by position, e.g. `_3=value` for index 3."""
    return tuple(overrides.get(f"_{index}", value) for index, value in enumerate(row))


def _build_postings() -> tuple[list[tuple], list[tuple]]:
    ids = [1, 1, 2, None, -7, 2**53 + 1, LEAST, GREATEST, 999, 1, 21]
    source = [
        (i // 2, _pick(ids, i), _pick(DAYS, i), _pick(TIMES, i // 3), _pick(AMOUNTS, i))
        + (
            _pick(["EUR", "eur", None, "", "EURO"], i),
            "CARD    ",
            _pick(TEXTS, i),
            _pick([True, False, None], i),
        )
        for i in range(3 * len(TEXTS))
    ]
    base_row = (
        100,
        1,
        date(2024, 5, 1),
        TIMES[0],
        Decimal("1.00"),
        "EU",
        "R",
        None,
        False,
    )
    daily_rows = [
        _replace_fields(base_row, _0=100 + day, _2=date(2024, 5, day))
        for day in range(1, 9)
    ]
    target = source[5:] + [
        daily_rows[0],
        daily_rows[0],
        *[daily_rows[1]] * 3,
        daily_rows[7],
        (None,) * 9,
        (None,) * 9,
    ]
    target += [
        _replace_fields(daily_rows[2], _7=""),
        _replace_fields(daily_rows[3], _7="null"),
        _replace_fields(daily_rows[4], _5="E", _6="UR"),
    ]
    target += [_replace_fields(daily_rows[5], _6=None, _7="R")]
    return (
        source
        + [
            daily_rows[0],
            *daily_rows[:7],
            _replace_fields(base_row, _2=date(2024, 12, 1), _3=datetime(2024, 12, 2)),
        ],
        target,
    )


def _build_accounts() -> tuple[list[tuple], list[tuple]]:
    source = [
        (
            i,
            text,
            _pick(TEXTS, i + 7),
            "SAVE  ",
            _pick([None, -32768, 32767], i),
            _pick(DAYS, i),
            DAYS[4],
        )
        + (
            _pick(AMOUNTS, i),
            _pick(ACCRUALS, i),
            _pick([None, 0.1, 0.0, -0.0], i),
            _pick([None, True], i),
        )
        + (_pick([None, *TIMES], i), _pick(TEXTS, i + 3))
        for i, text in enumerate(TEXTS)
    ]
    target = [(*row[:12], True) for row in source[:-2]]
    base_row = (
        0,
        "Zoë 😀 ",
        None,
        "CUR   ",
        1,
        DAYS[0],
        None,
        Decimal("10000000000.00"),
    )
    base_row += (ACCRUALS[3], 0.5, True, TIMES[2])
    edits = [
        dict(_1="Zoë 😀", _2="null", _3="CUR"),
        dict(_1="Zo? ? ", _2="other", _3="CUR    "),
        dict(_1="Zo", _3="", _4=None),
        dict(
            _7=Decimal("10000000000.01"),
            _8=Decimal("123456789012345680000"),
            _11=datetime(2024, 11, 3, 1, 30),
        ),
        dict(
            _7=Decimal("10000000000.02"), _8=Decimal("123456789012469135690.0246913579")
        ),
        dict(_8=Decimal("123456789012469135690.0246913578"), _9=float("nan")),
        dict(_1="newer", _11=TIMES[5]),
        dict(_1="older", _11=None),
    ]
    for account_id, edit in enumerate(edits, start=GREATEST - len(edits) + 1):
        source.append((*_replace_fields(base_row, _0=account_id), "retail"))
        target.append((*_replace_fields(base_row, _0=account_id, **edit), False))
    source += [
        (*_replace_fields(base_row, _0=-5), None),
        (*_replace_fields(base_row, _0=-6, _11=TIMES[0]), None),
    ]
    target += [
        (*_replace_fields(base_row, _0=-5, _9=score), None)
        for score in (0.5, float("nan"), None, 9.0)
    ]
    target += [
        (*_replace_fields(base_row, _0=-6, _1="an hour later", _11=TIMES[1]), None),
        target[1],
        target[1],
    ]
    return source, target + [
        (*_replace_fields(base_row, _0=key), True)
        for key in (None, None, 500, 501, 501)
    ]


def _build_catalogs() -> tuple[list[tuple], list[tuple]]:
    owners = [
        ("Ledger", "MIGRATOR"),
        ("Ledger", "MIGRATOR"),
        ("LEDGER", "MIGRATOR"),
        ("Odd $db", "MIGRATOR"),
    ]
    owners += [
        ("Landing", "MIGRATOR"),
        ("Audit", "Ledger"),
        ("Other", "migrator"),
        ("Lost", None),
        ("ROOT", "ROOT"),
    ]
    owners += [(f"ring{i}", f"ring{(i + 1) % 5}") for i in range(5)] + [
        ("deep0", "ring0")
    ]
    owners += [(f"deep{i + 1}", f"deep{i}") for i in range(35)]
    databases = [(name.ljust(30), owner and owner.ljust(30)) for name, owner in owners]
    databases += [("Audit", "ROOT"), ("deep9 ", "deep2")]

    objects = [
        (
            "Ledger",
            "Accounts",
            "T",
            10,
            [("Refdata", "Nation"), ("Ledger", "Accounts")],
        ),
        (
            "Ledger",
            "Postings",
            "T",
            None,
            [("Ledger ", "Accounts  "), ("Ledger", "Accounts"), None, (None, "x")],
        ),
        ("Ledger", "Orders", "T", -4, [("Gone", "Gone")]),
        ("Ledger", "AlertRequest", "T", 5, None),
        ("Ledger", "alertrequest2", "T", 5, []),
        ("Ledger", "Unknown", None, 5, [("Ledger", "Accounts")]),
        ("LEDGER", "POSTINGS", "T", 5, None),
        ("LEDGER", "Region", "T", 5, None),
        ("Odd $db", "case_files", "T", 2**60, None),
        ("Odd $db", "case files", "T", 5, None),
        ("Odd $db", "😀", "T", 5, [("Odd $db", "\uffee")]),
        ("Odd $db", "\uffee", "T", 5, None),
        ("Refdata", "Nation", "T", 5, None),
        ("Audit", "Accounts", "T", 5, None),
        ("Lost", "MonitorRequest", "T", 5, None),
        ("Ledger", "Ready", "V", None, [("Ledger", "Accounts")]),
        ("Ledger", "Bare", "V", None, None),
        (
            "Ledger",
            "Ping",
            "V",
            None,
            [("Ledger", "Pong"), ("Ledger", "Ready"), ("Ledger", "Unknown")],
        ),
        (
            "Ledger",
            "Pong",
            "V",
            None,
            [
                ("Ledger", "Ping"),
                ("Ledger", "Orders"),
                ("Gone", "Gone"),
                ("Gone", None),
            ],
        ),
        ("Ledger", "Behind", "V", None, [("Ledger", "Ping"), ("Refdata", "Nation")]),
        ("Chain", "v0", "V", None, [("Ledger", "Postings")]),
    ]
    objects += [
        ("Chain", f"v{i + 1}", "V", None, [("Chain", f"v{i}"), ("Refdata", "Nation")])
        for i in range(20)
    ]
    tables = [
        (database.ljust(30), name.ljust(30), *rest) for database, name, *rest in objects
    ]
    padding_variants = [
        ("Refdata", "Nation ", "V", 9, None),
        ("Ledger", "Ready", "M", 1, [("Ledger", "Bare")]),
    ]
    return databases, tables + tables[:2] + padding_variants


def _columns() -> list[tuple]:
    columns_by_table = {
        ("Ledger", "Accounts"): [
            ("account_id", "BIGINT", None, None, False),
            ("holder_name", "VARCHAR", 6, None, False),
            ("holder_name", "VARCHAR", 9, None, True),
            ("ADDRESS", "VARCHAR", 1, None, False),
            ("product_code", "CHAR", None, None, None),
            ("branch_no", "CHAR", 1, None, True),
            ("segment", "VARCHAR", 0, None, False),
        ],
        ("Ledger", "Postings"): [
            ("posting_id", "BIGINT", None, None, False),
            ("currency", "CHAR", 3, None, True),
        ],
        ("LEDGER", "ACCOUNTS"): [
            ("Account_ID", "PERIOD(DATE)", None, None, True),
            ("b`q", None, None, None, True),
        ],
        ("Types", "Decimals"): [
            (f"d{i}", "DECIMAL", *precision_scale, True)
            for i, precision_scale in enumerate(
                [
                    (15, None),
                    (16, 16),
                    (38, 0),
                    (39, 0),
                    (None, 2),
                    (0, 0),
                    (5, 6),
                    (5, -1),
                ]
            )
        ],
        ("Types", "Times"): [
            ("at", "TIME", None, None, True),
            ("small", "DECIMAL", 15, 2, True),
        ],
        ("Types", "Plain"): [("r", "REAL", None, None, True)],
        ("Types", "Others"): [
            ("lower", "integer", None, None, True),
            ("image", "BLOB", None, None, True),
        ],
    }
    return [
        (*table, i * 2 + 1, *column)
        for table, columns in columns_by_table.items()
        for i, column in enumerate(columns)
    ]


def _build_text_lake() -> tuple[list[tuple], list[tuple]]:
    def make_columns(*types):
        return [(f"c{i}", lake_type) for i, lake_type in enumerate(types)]

    drifted_columns = [
        ("account_id", "bigint"),
        ("Address", "string"),
        ("holder_name", None),
        ("address", "int"),
    ]
    drifted_columns += [None, ("x", "int")]
    table_specs = [
        (
            "cards",
            "card_swipes",
            ",",
            make_columns(
                "bigint", "bigint", "string", "string", "double", "int", "boolean"
            ),
        ),
        ("cards", "card disputes", ",", make_columns("int")),
        (
            "cards",
            "card_disputes",
            "|",
            [("a.b c", "int"), ("A.B C", "date"), (None, "boolean"), None],
        ),
        ("cards", "bare", ",", []),
        ("cards", "select", ".*", [("line", "string"), ("fields", "double")]),
        (
            "wires",
            "wire_orders",
            None,
            make_columns(
                "bigint", "bigint", "string", "string", "double", "string", "string"
            ),
        ),
        ("ledger", "accounts", "", drifted_columns),
        ("Mixed", "Times", "\\", make_columns("string", "string", "string")),
    ]
    catalog = [
        (f"lake/{database}/{name}", f"{database}_ext", name, *rest)
        for database, name, *rest in table_specs
    ]
    catalog += [
        ("lake/plain", "cards", "plain", ",", []),
        ("lake/upper", "cards_EXT", "upper", ",", make_columns("string")),
    ]

    numbers = [
        "-0",
        "007",
        "+1",
        " 1",
        "1 ",
        "1.",
        ".5",
        "1.25E7",
        "1e3",
        "1E-400",
        "NaN",
        "٣",
        "1\u2028",
        "TRUE",
    ]
    numbers += [
        "true",
        "2147483647",
        "2147483648",
        str(LEAST),
        str(GREATEST + 1),
        "",
        "null",
        "\\N",
        "9" * 16 + ".99",
    ]
    days = [
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "1900-02-29",
        "2024-2-3",
        "",
        "null",
    ]
    times = [
        "02:30:00",
        "23:59:59.999999",
        "24:00:00",
        "08:15:60",
        "08:15:00.1234567",
        "08:15:00.",
        "8:15:00",
    ]
    swipes = [f"{number},{number},t,m,{number},{number},{number}" for number in numbers]
    swipes += [
        "",
        ",,,,,,",
        "1,2",
        '1,2,t,"A, B",3.5,4,true',
        "1,2,null,null,null,3.5,4,false",
        "1,2,\\N,\\N,1,2,true",
    ]
    wires = [f"{number}|2|2024-01-01|pay|1|EUR|" for number in numbers]
    wires += [f"1|{number}||null||\\N|null" for number in numbers] + [
        f"1|||x|{number}||" for number in numbers
    ]
    wires += [f"1|2|{day}||0.5||" for day in days] + [
        f"1||||||{day} 00:00:00" for day in days
    ]
    wires += [f"1||||||2024-03-10 {time}" for time in times]
    malformed_lines = ["headless", "", "1|2|d|first", "", "42", "last|1|EUR|t", "2|cut"]
    malformed_lines += ["3|2|d|a|b|1|EUR|t", "4|2|d|x|1|EUR|t", ""]
    temporal_lines = ["2024-01-01\\00:00:00\\2024-01-01 00:00:00.123456789"] * 19 + [
        "x\\x\\x",
        "\\x\\",
        "x",
    ]
    files = {
        ("lake/cards/card_swipes", "a"): swipes + swipes[:2],
        ("lake/cards/card_disputes", "a"): [
            "1|x|true|y",
            "x|\\N|no|",
            "1",
            "1|2|3|4|5",
        ],
        ("lake/cards/bare", "a"): ["", "x,y"],
        ("lake/cards/select", "a"): ["a.*1.5", "abc", ".*.*"],
        ("lake/wires/wire_orders", "a"): [line.replace("|", "\x01") for line in wires],
        ("lake/wires/wire_orders", "b"): [
            line.replace("|", "\x01") for line in malformed_lines
        ],
        ("lake/Mixed/Times", "a"): temporal_lines,
        ("lake/plain", "a"): ["x", "y", "y"],
        ("lake/unclaimed", "😀"): ["y", "x", "y"],
        ("lake/unclaimed", "\uffee"): ["y", "y", "x"],
        ("lake/unclaimed", "other counts"): ["x", "x", "y"],
        ("lake/unclaimed", "part"): ["x", "y"],
    }
    lines = [
        (*file, i * 5000 + 1, line)
        for file, content in files.items()
        for i, line in enumerate(content)
    ]
    return catalog, lines[::-1]


def _build_history() -> list[tuple]:
    rng, rows = random.Random(7), []
    for attempt in range(400):
        started_at = rng.choice(TIMES[:4]) + timedelta(hours=rng.choice([0, 0, -1, 24]))
        rows.append(
            (
                attempt,
                rng.randrange(30),
                rng.choice(["db", "DB", "db "]),
                f"t{int(rng.expovariate(0.3))}",
            )
            + (rng.choice(["lake", "lake", "managed", "managed", "other"]),)
            + (rng.choice(["ok", "ok", "ok", "failed", "running", "OK"]), started_at)
            + (
                rng.choice([None, -1, 0, 10**6, GREATEST]),
                rng.choice([None, 0, 5]),
                rng.choice([None, 0, 2]),
            )
            + (
                rng.choice([None, -1, 0, 1, 2, 3, 4, 5, 6]),
                rng.choice([None, -5, 0, 999, 3_600_000]),
            )
            + (rng.choice([None, "lost\nconnection"]),)
        )
    for i, row_count in enumerate(
        [GREATEST, GREATEST // 2, GREATEST, GREATEST // 2 + 1], start=1000
    ):
        rows.append(
            (
                i,
                i,
                "huge",
                "t",
                "lake",
                "ok",
                TIMES[0] + timedelta(i - 1000),
                1,
                1,
                0,
                row_count,
                1,
                None,
            )
        )
    rows.append(
        (2000, 2000, "whole", "t", "managed", "ok", TIMES[0], 1, 1, 0, 3, 1999, None)
    )
    return rows + rows[::9]


def _build_change_log() -> list[tuple]:
    rng, rows = random.Random(8), []
    for change_id in range(90):
        operation = rng.choice(["insert", "update", "delete", "delete", "DELETE"])
        values = _pick(_build_accounts()[0], change_id)[1:]
        rows.append(
            (
                change_id,
                rng.choice(TIMES),
                operation,
                rng.choice([LEAST, *range(12)]),
                *values,
            )
        )
    return rows + rows[::4]


TABLES = {
    **dict(zip(("postings", "managed_postings"), _build_postings())),
    **dict(zip(("accounts", "managed_accounts"), _build_accounts())),
    **dict(zip(("catalog_databases", "catalog_tables"), _build_catalogs())),
    **dict(zip(("external_tables", "lake_lines"), _build_text_lake())),
    "catalog_columns": _columns(),
    "load_history": _build_history(),
    "account_changes": _build_change_log(),
    "term_deposits": [
        (
            1,
            None,
            -13,
            -1,
            (DAYS[4], DAYS[0]),
            (TIMES[0], None),
            [None, Decimal("-0.000001")],
            [*TEXTS, "<a>&amp;]]>"],
        ),
        (2, 1, 0, GREATEST, (None, None), None, [], ["x" * 100_001]),
        (3, *[None] * 7),
    ],
    "appliance_tables": [
        *[
            ("BANKING", name)
            for name in (
                "ACCOUNTS",
                "Postings",
                "POSTINGS",
                "REGION",
                "REGION",
                "ORDERS",
                "NATION ",
            )
        ],
        *[
            ("BANKING", "CASE FILES"),
            ("BANKING", "CASE_FILES"),
            ("banking", "NATION"),
            ("LEDGER", "ACCOUNTS"),
        ],
    ],
    "case_files": [
        *[
            (i, None, _pick(TIMES, i), text, text, bytes(i) or None, 1, 0.1)
            for i, text in enumerate(TEXTS)
        ],
        (-1, 1, None, "at the limit", "x" * 65_535, b"\xff" * 65_536, None, None),
        (GREATEST, 1, None, "over it in bytes only", "é" * 32_768, b"", 0, 1.0),
    ],
    "nation": [(1, "Atlantis", 1), (1, "Atlantis", 1)],
    "embeddings": [(1, [0.5, None, float("nan")], None), (2, [], 1), (3, None, 1)],
}
