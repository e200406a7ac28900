"""Test dataset generators. All names, addresses and data quality issues are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfload.queries.shared_sql import STAGED_COLUMNS

RowsByTable = Mapping[str, Sequence[Sequence]]

BOM = "\N{BYTE ORDER MARK}"


def _string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


def _int64_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.int64()) for name in names]


SCHEMAS = {
    table: _string_fields(*columns) for table, columns in STAGED_COLUMNS.items()
} | {
    "members_next": _string_fields(*STAGED_COLUMNS["members"]),
    "book_updates": [
        ("update_id", pa.int64()),
        ("exported_at", pa.timestamp("us")),
        *_string_fields(*STAGED_COLUMNS["books"]),
    ],
    "csv_files": _string_fields("file_path", "header_text"),
    "csv_records": [
        ("record_id", pa.int64()),
        *_string_fields("file_path", "record_text"),
    ],
    "customer": _int64_fields("c_custkey"),
    "supplier": _int64_fields("s_suppkey"),
    "part": _int64_fields("p_partkey"),
    "orders": _int64_fields("o_orderkey", "o_custkey"),
    "lineitem": _int64_fields("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"),
}


def write_data_folder(data_dir: Path, tables: RowsByTable) -> str:
    """Write every table in ``SCHEMAS`` as Parquet; those missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def format_csv_record(values: Sequence[str | None]) -> str:
    """Format a CSV record in database dump style: all values quoted, with an unquoted NULL for nulls."""
    return ",".join(
        "NULL" if value is None else '"' + value.replace('"', '""') + '"'
        for value in values
    )


def archive(files: Mapping[str, Sequence[str | None]]) -> dict[str, list]:
    """Build the CSV archive tables from files, each given as a header followed by its records."""
    records = [
        (path, record) for path, (_, *records) in files.items() for record in records
    ]
    return {
        "csv_files": [(path, lines[0]) for path, lines in files.items()],
        "csv_records": [
            (3 * index - 100, *record) for index, record in enumerate(records)
        ][::-1],
    }


def export_csv_records(tables: RowsByTable) -> dict[str, list[str]]:
    """Return a CSV dump of each staged table as a header and records, keyed by file path."""
    return {
        f"export/{name}.csv": [
            format_csv_record(row) for row in [columns, *tables[name]]
        ]
        for name, columns in STAGED_COLUMNS.items()
    }


def export_csv_text(tables: RowsByTable) -> dict[str, str]:
    """Return the output of ``export_csv_records`` as a mapping of file name to file contents."""
    return {
        Path(path).name: "".join(f"{line}\n" for line in lines)
        for path, lines in export_csv_records(tables).items()
    }


def make_clean_library() -> dict[str, list]:
    """Build a small library dataset that passes validation, except for two returns with no matching loan."""
    return {
        "branch": [
            ("B1", "S1", "1 Quay Lane", "+99901"),
            ("B2", "S9", "Flat 2\\B, Mill Yard", "00099902"),
        ],
        "employees": [
            ("S1", "Ivo Brandt", "Head", "52000.00", "B1"),
            ("S2", "Una Kerr", None, "12345678.5", None),
        ],
        "books": [
            ("007", "2046", "Crime", "7.00", "yes", "O'Dea & Lund", "Kiln, Printers"),
            (
                "008",
                'The "Long" Road',
                None,
                "4.205",
                "no",
                "Åse Holm",
                "Kiln, Printers",
            ),
            ("009", "2046", "Crime", "free", "yes", "O'Dea & Lund", None),
        ],
        "members": [
            ("M1", " Edda Voss ", "4 Elm Row\nUpper Dale", "2021-3-9"),
            ("M2", "Rune Aas", None, None),
        ],
        "issued_status": [
            ("L1", "M1", "2046", "2024-01-05", "007", "S1"),
            ("L2", "M1", 'The "Long" Road', " 2024-02-29 ", "008", "S2"),
            ("L3", None, None, "2024-12-01", None, None),
        ],
        "return_status": [
            ("R1", "L1", None, "2024-01-20", None),
            ("R2", "L1", None, "2024-01-21", None),
            ("R3", "L77", None, "2024-03-01", None),
            ("R4", None, None, None, None),
        ],
    }


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "  ",
    "NULL",
    "n/a",
    " padded ",
    "two  spaces",
    'say "hi"',
    "a,b",
    "back\\",
    "line\nbreak",
]
EDGE_CASE_TEXTS += [
    "cr\r",
    "crlf\r\nx",
    "\t",
    "Größe",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{NO-BREAK SPACE}",
]
EDGE_CASE_TEXTS += [
    "📘",
    "ﬁ",
    "#1",
    '"',
    "x" * 50 + "   ",
    "x" * 51,
    "📘" * 100,
    "y" * 3078,
]
EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "NULL",
    " 2024-1-5 ",
    "2023-02-29",
    "2024-02-29",
    "2024-01",
    "2024-01-02 x",
    "2024-01-02\t",
]
EDGE_CASE_DATES += [
    "2024-01-02\n",
    "0000-01-01",
    "0001-1-1",
    "1582-10-10",
    "9999-12-31",
    "3/4/2024",
    "13/4/2024",
    "4/4/2024",
]
EDGE_CASE_DATES += ["4.13.2024", "13.4.2024", "20240230", "20240229", "1/1/0000"]
EDGE_CASE_DATES += ["２０２４-01-01", "24-1-1", "+2024-01-01"]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    " 5 ",
    "5.",
    ".5",
    ".",
    "-1.005",
    "+1.004",
    "1e3",
    "$4",
    "4,20",
    "5\n",
    "NaN",
    "-0",
    "٣",
]
EDGE_CASE_AMOUNTS += [
    "99999999.994",
    "99999999.995",
    "-99999999.99",
    "9" * 50,
    "0" * 50 + "1.5",
    "2." + "9" * 50,
    "4000",
]


class _DirtyValueGenerator:
    """Generates mostly valid values with occasional edge cases, deterministically for a given seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def mostly(
        self,
        value: str | None,
        edge_cases: Sequence[str | None],
        edge_case_rate: float = 0.15,
    ) -> str | None:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else value
        )

    def key(self, value: str, edge_case_rate: float = 0.12) -> str | None:
        edge_cases = [
            None,
            "",
            value.lower(),
            f"{value} ",
            f" {value}",
            f"{value}-too-long-by-far",
        ]
        return self.mostly(value, edge_cases, edge_case_rate)

    def text(self, *choices: str) -> str | None:
        value = self.random.choice(choices)
        return self.mostly(
            self.mostly(value, [value.upper(), f" {value}", value.replace(" ", "  ")]),
            EDGE_CASE_TEXTS,
            0.1,
        )

    def day(self, start_date: date, n_days: int) -> str | None:
        return self.mostly(
            str(start_date + timedelta(self.random.randrange(n_days))), EDGE_CASE_DATES
        )

    def amount(self) -> str | None:
        return self.mostly(
            self.random.choice(["3.00", "3.5", "4", "4.00"]), EDGE_CASE_AMOUNTS, 0.25
        )

    def skewed(self, n: int) -> int:
        """Return the hot key 0 a third of the time, otherwise a random integer from 0 to ``n + 1``."""
        return 0 if self.random.random() < 1 / 3 else self.random.randrange(n + 2)

    def typo(self, text: str, alphabet: str = "abé📘") -> str:
        for _ in range(self.random.randrange(3)):
            index = self.random.randrange(len(text))
            text = (
                text[:index]
                + self.random.choice(["", *alphabet])
                + text[index + self.random.randrange(2) :]
            )
        return text

    def table(self, rows: list[tuple]) -> list[tuple]:
        """Add exact duplicates, duplicate keys with conflicting values and all-null rows, then shuffle."""
        duplicates = self.random.choices(rows, k=len(rows) // 10) + [rows[1]] * (
            len(rows) // 4
        )
        sampled_rows = self.random.choices(rows[2:], k=len(rows) // 12)
        conflicts = [(row[0], *self.random.choice(rows)[1:]) for row in sampled_rows]
        rows = rows + duplicates + conflicts + [(None,) * len(rows[0])] * 2
        return self.random.sample(rows, len(rows))


def _make_isbn(index: int) -> str:
    return f"979-0-0000-{index * 7 % 1000:04}-{index % 10}"


def _make_dirty_files(
    generator: _DirtyValueGenerator, tables: RowsByTable
) -> dict[str, list[str | None]]:
    def make_fuzzed_records(n_records: int) -> list[str]:
        fragments = [
            '"',
            '""',
            ",",
            ",",
            "\n",
            "\r",
            "a",
            "b c",
            '"x"',
            '"y,\nz"',
            "\\",
            " ",
            "NULL",
            "é",
            BOM,
        ]
        return [
            "".join(
                generator.random.choices(fragments, k=generator.random.randrange(6))
            )
            for _ in range(n_records)
        ]

    loans = [
        format_csv_record([row[5], "remark", *row[:5], "again"])
        for row in tables["issued_status"]
    ]
    loan_header = 'Issued Emp. ID,Remark, issued-id ,ISSUED_MEMBER_ID,"Issued Book, Name",Issued Date,issued book isbn,Issued ID'
    return export_csv_records(tables) | {
        "export/one column.csv": ["code", "007", '""', "NULL", "", "7", "code"],
        "export/zero.csv": [None, "lost,record"],
        "export/old/members.csv": ["member_id,reg_date", "M1,junk"],
        "inbox/Issued Status.csv": [
            BOM + loan_header,
            *loans,
            loan_header,
            *make_fuzzed_records(30),
        ],
        "inbox/members.csv": [BOM + '"Member ID",Name', *make_fuzzed_records(300)],
        "inbox/Members!.csv": ["a", "1"],
        "inbox/at budget.csv": ["a,b", '"open,1', 'closed",2', "1,2", *["1"] * 49],
        "inbox/over budget.csv": ["a,b", "1,2", *["1,2,"] * 51],
        "inbox/_2nd [copy] {a,b}*: 100% Größe.csv": [
            " Unit Price ($),2nd,%%,,a,A,a_1,a,Größe,col",
            "1,2,3,4,5,6,7,8,9,0",
        ],
        "inbox/types.csv": [
            "whole,huge,real,flag,word,padded,none,day,junk",
            "+1,9223372036854775807,5.,TRUE,yes,1,NULL,2024-01-01,1",
            '"-9223372036854775808",9223372036854775808,-.5E-3,false,no, 2,"N/A",2024-01-02,1d',
            "007,NA,1e3,None,,3,,,NaN",
        ],
        "inbox/windows.csv": ["a,b\r", "1,2\r", '1,"2"\r', "\r"],
        "inbox/header only.csv": ["a,b"],
        "inbox/branch.csv": [None],
        "inbox/Branch.csv": ["contact_no,branch_id,Branch ID,branch_address,extra"],
        "inbox/empty header.csv": ["", "1"],
        "inbox/broken header.csv": ['"a,b', 'c",d'],
        "inbox/.csv": ["a", "1"],
        "inbox/upper.CSV": ["a", "1"],
        "inbox/members.csv.bak": ["a", "1,2"],
        "inbox/nested.csv/inner.csv": ["a", "1"],
        "inbox/../escape.csv": ["a", "1"],
    }


def make_dirty_library(seed: int = 0) -> dict[str, list]:
    """Build small versions of all tables with every type of data quality issue, hot keys and heavily duplicated rows."""
    generator = _DirtyValueGenerator(seed)
    choice = generator.random.choice
    key = generator.key
    text = generator.text
    titles = ["Red Kite", "Salt and Iron", "2046", "Кот и мышь"]

    def make_branch(index: int) -> tuple:
        return key(f"B{index}"), key(f"S{choice(range(42))}"), text("Quay"), text("+01")

    def make_employee(index: int) -> tuple:
        return (
            key(f"S{index}"),
            text("Ivo"),
            text("Head"),
            generator.amount(),
            key(f"B{generator.skewed(25)}"),
        )

    def make_book(index: int) -> tuple:
        details = (
            text(*titles),
            text("Crime", "Poetry"),
            generator.amount(),
            text("yes", "no"),
        )
        return (
            key(_make_isbn(index)),
            *details,
            text("Ann Ito", "Bo Lund"),
            text("Kiln Press", "Owl House"),
        )

    def make_member(index: int) -> tuple:
        name = generator.typo(
            choice(["Edda Voss", "Rune Aas", "Ode", "Long " * 12 + "name"])
        )
        address = text(
            *["1 Hostel Row"] * 12,
            *[f"{house_number} Elm Row" for house_number in range(20)],
        )
        return (
            key(f"M{index}"),
            text(name),
            address,
            generator.day(date(2023, 1, 1), 700),
        )

    def maybe_update_member(row: tuple) -> tuple:
        return choice([row, row, (row[0], *make_member(0)[1:])])

    def make_loan(loan_number: int) -> tuple:
        isbn = _make_isbn(generator.skewed(60))
        isbn = generator.mostly(
            key(isbn, 0.05),
            [isbn.replace("-", ""), f"{isbn[:-1]}{choice('059')}", f"ISBN {isbn}"],
        )
        issued_date = generator.mostly(
            generator.day(date(2024, 10, 20), 60),
            ["2024-11-25", "2023-06-01", "2023-12-01"],
        )
        loan_id = key(f"L{loan_number:09}")
        member_id = key(f"M{generator.skewed(150)}", 0.05)
        return (
            loan_id,
            member_id,
            text(*titles),
            issued_date,
            isbn,
            f"S{generator.skewed(40)}",
        )

    def make_return(index: int) -> tuple:
        loan_id = key(
            f"L{loan_numbers[generator.skewed(490)] + choice([0, 0, 0, 1, -1]):09}"
        )
        return (
            key(f"R{index}"),
            loan_id,
            None,
            generator.day(date(2024, 10, 25), 80),
            generator.mostly(None, [""], 0.01),
        )

    def make_book_update(update_id: int) -> tuple:
        time_offset = timedelta(
            days=choice(range(30)),
            hours=choice([0, 0, 9, 17]),
            microseconds=choice([0, 1]),
        )
        return (
            update_id,
            datetime(2024, 10, 25) + time_offset,
            *make_book(generator.skewed(70)),
        )

    loan_numbers = [
        *generator.random.sample(range(16_000, 16_700), 497),
        5,
        70_000,
        999_999_999,
    ]
    members = [make_member(index) for index in range(150)]
    updates = [make_book_update(update_id) for update_id in range(400)]
    nullable_keys = [None, *range(12)]
    tables = {
        "branch": generator.table([make_branch(index) for index in range(25)]),
        "employees": generator.table([make_employee(index) for index in range(40)]),
        "books": generator.table([make_book(index) for index in range(60)]),
        "members": generator.table(members),
        "members_next": generator.table(
            [maybe_update_member(row) for row in members[15:]] + [make_member(200)]
        ),
        "issued_status": generator.table(
            [make_loan(loan_number) for loan_number in loan_numbers]
        ),
        "return_status": generator.table([make_return(index) for index in range(400)]),
        "book_updates": updates + generator.random.choices(updates, k=40),
        "customer": [(n,) for n in range(10)],
        "supplier": [(n,) for n in range(8)],
        "part": [(n,) for n in range(9)],
        "orders": [(n, choice(nullable_keys)) for n in range(10)],
        "lineitem": [
            (choice(range(12)), *generator.random.choices(nullable_keys, k=3))
            for _ in range(60)
        ],
    }
    archive_tables = archive(_make_dirty_files(generator, tables))
    archive_tables["csv_records"].append((10**15, "inbox/unlisted.csv", "1,2"))
    return tables | archive_tables
