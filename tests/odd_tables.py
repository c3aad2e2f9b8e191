"""Build small test data folders from generated edge cases or from rows supplied by a test.

All values are synthetic, and many are deliberately malformed. They are sampled from small pools
so that ties, duplicates and conflicts are common.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bankmart.sources import tables
from bankmart.sources.deliveries import HEADER_LINE

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_STRINGS = [
    " PUNE",
    "PUNE ",
    "pune",
    "PÚNE",
    "PU\u0301NE",
    'x "y", z',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines\r",
    "#hash",
    "tab\tand\x00nul,",
    "\ufeffmarked",
    "पण",
    "\U0001f3e6",
    "～",
    " ",
    'LONG, "ROAD" ' * 400,
]
_MISSING_TOKENS = [None, "", "nan", "NULL", "#N/A N/A", "<NA>"]
_EDGE_CASE_DATES = [
    *(
        "1/1/1800",
        "29/2/00",
        "29/2/23",
        "31/4/23",
        "0/1/90",
        "13/13/90",
        "12/31/85",
        "1/2/1677",
    ),
    *(
        "1/2/2262",
        "1/2/0090",
        "1/2/199",
        "001/2/90",
        " 1/2/90",
        "1/2/90\n",
        "१/2/90",
        "junk",
    ),
    *(
        "1/1/74",
        "1/1/75",
        "1/1/68",
        "1/1/69",
        "5/6/1923",
        "5/6/1922",
        "5/6/05",
        "5/6/06",
    ),
    *("2/8/23", "2/8/2023", "8/13/23"),
]
_EDGE_CASE_NUMBERS = [
    *(
        "0",
        "-0",
        "-0.0",
        "250.",
        ".5",
        "+5",
        "1e3",
        " 250",
        "250\n",
        "1,250.00",
        "Infinity",
    ),
    *("0250", "-12.125", "9999999", "1" * 16, "२५"),
]
_EDGE_CASE_TIMES = [
    0,
    5959,
    55959,
    60000,
    115959,
    215959,
    220000,
    235959,
    240000,
    126100,
    120060,
    -1,
]
_LOCATIONS = ["PUNE", "AGRA", "KOTA", *(f"TOWN {number}" for number in range(12))]


def write_tables(folder: Path, rows_by_table: Mapping[str, Sequence[Sequence]]) -> str:
    """Write one Parquet file per table. Tables missing from `rows_by_table` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in tables.TABLE_COLUMNS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_rows(seed: int = 7, size: int = 600) -> dict[str, list[tuple]]:
    """Generate rows for all seven tables, skewed so one customer has a third of the transactions."""
    generator = _RowGenerator(seed)
    feed = generator.with_copies([generator.feed_row() for _ in range(2 * size)])
    files = [generator.file(file_index, size // 10) for file_index in range(10)]
    redelivered = [("again/" + path, *line) for path, *line in files[0]]
    return {
        tables.RAW_TRANSACTIONS: feed,
        tables.CSV_LINES: [line for file in [*files, redelivered] for line in file],
        tables.STAGED_TRANSACTIONS: generator.staged(size),
        tables.MART_CUSTOMERS: generator.with_copies(
            [generator.customer() for _ in range(size // 6)]
        ),
        tables.MART_TRANSACTIONS: generator.with_copies(
            [generator.transaction() for _ in range(size)]
        ),
        tables.MART_DATES: [
            date_row(day) for day in generator.days[2:-2] if generator.random() < 0.9
        ],
        tables.PARTNER_LINES: [
            line
            for file_index in range(14)
            for line in generator.partner_file(file_index, size // 10)
        ],
    }


def date_row(day: date) -> tuple:
    quarter = (day.month + 2) // 3
    return day, day.year, day.month, f"{day:%B}", quarter, int(f"{day:%Y%m%d}")


class _RowGenerator(random.Random):
    # Runs of consecutive days, with no dates in 2021.
    days = [
        start + timedelta(days=offset)
        for start in (
            date(2020, 2, 25),
            date(2020, 12, 22),
            date(2022, 6, 26),
            date(2023, 3, 27),
        )
        for offset in range(10)
    ]

    def mostly(
        self, default: object, edge_cases: Sequence, edge_case_rate: float = 0.08
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows[:20], k=len(rows) // 8)

    def customer_id(self) -> str:
        return self.mostly(f"C{self.randrange(90)}", ["C7700123"], 1 / 3)

    def transaction_id(self) -> str:
        return f"T{self.randrange(500)}"

    def gender(self) -> str | None:
        return self.mostly(self.choice("MF"), ["m", "T", "M ", "", "nan", None])

    def location(self) -> str | None:
        return self.mostly(
            self.choice(_LOCATIONS), [*EDGE_CASE_STRINGS, "", "NA", None, None], 0.3
        )

    def amount(self) -> float | None:
        default = self.choice([250.0, 100.5, self.randrange(100_000) / 100])
        return self.mostly(
            default, [None, None, 0.0, -0.0, -250.0, -9000.0, 0.0625, 1e7], 0.2
        )

    def balance(self) -> float | None:
        edge_cases = [None, 0.0, -1.0, 999.99, 1000.0, 5000.0, 10000.0, 1e9]
        return self.mostly(float(self.randrange(12_000)), edge_cases, 0.5)

    def time(self) -> int | None:
        return self.mostly(
            self.randrange(24) * 10000 + 3007, [None, *_EDGE_CASE_TIMES], 0.4
        )

    def feed_row(self) -> tuple:
        birth_date = (
            f"{self.randint(1, 28)}/{self.randint(1, 12)}/{self.randint(50, 99)}"
        )
        day = self.choice(["2/8/23", "02/08/23", "13/8/23", "29/2/24", "1/12/23"])
        amounts = ["250", "250.00", "100.5", str(self.randrange(1000))]
        values = (
            self.mostly(self.transaction_id(), ["t1", "T", "T1\n"], 0.02),
            self.mostly(self.customer_id(), ["c7700123", "C1 "], 0.02),
            self.mostly(birth_date, [day, *_EDGE_CASE_DATES], 0.25),
            self.gender(),
            self.location(),
            self.mostly(self.choice(amounts), _EDGE_CASE_NUMBERS),
            self.mostly(day, _EDGE_CASE_DATES),
            self.mostly(str(self.time()), ["14:32:07", "90000.0", "090000"], 0.04),
            self.mostly(self.choice(amounts), _EDGE_CASE_NUMBERS),
        )
        if self.random() < 0.1:
            # Duplicate one transaction in varying formats that only some loads treat as distinct.
            variant_fields = (
                self.choice(["2/8/23", "02/08/23"]),
                "90000",
                self.choice(amounts[:2]),
            )
            return (
                "T9",
                "C1",
                "4/4/80",
                "F",
                self.choice(_LOCATIONS[:2]),
                "250",
                *variant_fields,
            )
        return tuple(self.mostly(value, _MISSING_TOKENS, 0.01) for value in values)

    def line(self) -> str:
        def format_field(value: str | None) -> str:
            text = (value or "").replace("\n", " ").replace("\r", " ")
            skip_quoting = '"' not in text and "," not in text and self.random() < 0.8
            return text if skip_quoting else '"' + text.replace('"', '""') + '"'

        line = ",".join(map(format_field, self.feed_row()))
        malformed = [
            "",
            " ",
            line[:-12],
            line + ",x",
            line + '"',
            '"' + line,
            line.replace(",", ";"),
        ]
        return self.mostly(
            line, [*malformed, ",,,,,,,,", "#" + line, " " + line, HEADER_LINE], 0.2
        )

    def file(self, file_index: int, num_rows: int) -> list[tuple]:
        headers = [
            HEADER_LINE.lower(),
            "\ufeff" + HEADER_LINE,
            "\ufeff" * 2 + HEADER_LINE,
            "",
        ]
        header = [*headers, self.line(), *[HEADER_LINE] * 5][file_index]
        texts = [
            header,
            *(self.line() for _ in range(0 if file_index == 5 else num_rows)),
        ]
        path = f"in box/{'deep/' * (file_index % 3)}f={file_index}.csv"
        start = datetime(2023, 12, 31, 23, 59, 30) + timedelta(
            days=20 * (file_index - 7)
        )
        lines = [
            (path, line_no, text, start + timedelta(seconds=line_no))
            for line_no, text in enumerate(texts, start=1)
        ]
        return lines[1:] if file_index == 6 else lines

    def partner_file(self, file_index: int, num_rows: int) -> list[tuple]:
        """Generate a file with its own column layout and date format. Some headers are invalid."""
        columns = [*HEADER_LINE.split(","), '"Remark, if any"', "CustGender"]
        column_order = self.sample(range(11), 11) if file_index % 2 else list(range(9))
        header = ",".join(columns[i] for i in column_order)
        invalid_headers = [
            header.replace("DOB", "Born"),
            header + '"',
            "\ufeff" * 2 + header,
            "",
        ]
        texts = [
            [*invalid_headers, "\ufeff" + header.upper(), *[header] * 9][file_index]
        ]
        for _ in range(0 if file_index == 5 else num_rows):
            row = [*(value or "" for value in self.feed_row()), "a, b", "X"]
            row[2], row[6] = (self.restyled(row[i], file_index % 3) for i in (2, 6))
            fields = (
                row[i].replace('"', '""').replace("\r", " ") for i in column_order
            )
            line = ",".join(
                f'"{field}"' if {*'",'} & {*field} else field for field in fields
            )
            texts.append(
                self.mostly(line, ["", " ", line[:-12], line + ",x", line + '"'])
            )
        lines = [
            (
                f"bank {file_index}/f.csv",
                line_no,
                text.replace("\n", " "),
                datetime(2024, 1, 1),
            )
            for line_no, text in enumerate(texts, start=1)
        ]
        return lines[1:] if file_index == 6 else lines

    def restyled(self, date_text: str, format_index: int) -> str:
        if date_text.count("/") != 2:
            return date_text
        day, month, year = date_text.split("/")
        century = "" if len(year) > 2 else "20" if year < "50" else "19"
        variants = [
            date_text,
            f"{month}/{day}/{year}",
            f"{century}{year}-{month:0>2}-{day:0>2}",
        ]
        time_suffixes = [
            " 4:32",
            "T14:32:07",
            " 24:00",
            " 9:60",
            "  9:00",
            " 9:00Z",
            " 9:00 9:00",
        ]
        return self.mostly(
            variants[format_index], [*variants, "2023-13-01"]
        ) + self.mostly("", time_suffixes, 0.2)

    def staged(self, size: int) -> list[tuple]:
        records = self.with_copies([self.staged_record() for _ in range(size)])
        record_ids = self.sample(range(-50, 10 * size), len(records))
        return [
            (record_id, self.arrival(), *record)
            for record_id, record in zip(record_ids, records)
        ]

    def arrival(self) -> datetime:
        default = datetime(2023, 12, 25) + timedelta(days=self.randrange(14))
        # Timestamps near midnight, earlier than most transactions, and in a daylight saving gap.
        edge_cases = [
            datetime(2023, 12, 31, 23, 59, 59, 999_999),
            datetime(2020, 2, 26, 0, 0, 0, 500_000),
            datetime(2024, 3, 10, 2, 30),
        ]
        return self.mostly(default, edge_cases, 0.2)

    def staged_record(self) -> tuple:
        day = self.mostly(
            self.choice(self.days), [date(2023, 12, 31), date(2023, 12, 2)], 0.2
        )
        default_dob = self.choice(
            [date(1990, 6, 30), date(1985, 7, 1), date(2057, 3, 4)]
        )
        edge_case_dobs = [
            day,
            date(1800, 1, 1),
            date(2000, 2, 29),
            date(2023, 12, 31),
            date(2010, 1, 1),
        ]
        return (
            self.mostly(self.transaction_id(), [None, ""], 0.04),
            self.mostly(self.customer_id(), [None, "", "C999"], 0.05),
            self.mostly(default_dob, [None, *edge_case_dobs], 0.25),
            self.gender(),
            self.location(),
            self.balance(),
            self.mostly(day, [None], 0.03),
            self.time(),
            self.amount(),
        )

    def customer(self) -> tuple:
        age = self.mostly(
            self.randint(18, 100), [None, 17, 24, 25, 39, 40, 59, 60, 101], 0.5
        )
        customer_id = self.mostly(self.customer_id(), ["", "C900", "C901"], 0.06)
        return customer_id, age, self.gender(), self.location(), self.balance()

    def transaction(self) -> tuple:
        customer_id = self.mostly(self.customer_id(), [""], 0.01)
        return (
            self.transaction_id(),
            self.choice(self.days),
            self.time(),
            self.amount(),
            customer_id,
        )
