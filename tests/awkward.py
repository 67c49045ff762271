"""Generate small synthetic input tables with a high rate of dirty data and edge cases."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_SCHEMA_ENTRY_TYPE = pa.struct(
    [("column_name", pa.string()), ("data_type", pa.string())]
)
_COLUMN_TYPES = {
    **dict.fromkeys(
        ("transaction_id", "change_id", "file_id", "declared_rows"), pa.int64()
    ),
    **dict.fromkeys(("city_id", "state_id"), pa.int64()),
    **dict.fromkeys(("installments", "line_no"), pa.int32()),
    **dict.fromkeys(
        ("purchase_date", "received_at", "changed_at", "delivered_at"), _TIMESTAMP_TYPE
    ),
    "purchase_amount": pa.decimal128(12, 2),
    "business_date": pa.date32(),
    "declared_columns": pa.list_(_SCHEMA_ENTRY_TYPE),
}

_MERCHANT_IDS = [f"M{number:02d}" for number in range(40)]
_EDGE_CASE_IDS = [None, "", " ", "m01", "M01 ", "Alpha", "unlisted"]
_MERCHANT_NAMES = [
    *(
        None,
        "",
        " ",
        "Alpha",
        "ALPHA ",
        "Alpah",
        "lpha",
        "Alphas",
        "Beta",
        "Zeta",
        "x",
        "y",
        "M03",
    ),
    *("Café", "Café", "CAFÉ", "\U0001f600", "～", "tab\t", " ", 'say "hi", twice'),
    *(
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "long " * 40,
        "lung " + "long " * 39,
    ),
    *("long " * 20 + "lang " + "long " * 19, "#1", "null", "NULL"),
]
_CATEGORIES = (
    ["food"] * 4 + ["fuel"] * 3 + [None, None, "", " ", "Food", "Unknown category"]
)
_AMOUNTS = [
    "0.10",
    "0.20",
    "0.30",
    "1.00",
    "1.01",
    "-1.00",
    "-1.01",
    "0.00",
    "25.00",
    None,
]
_BOUNDARY_TIMESTAMPS = [
    "2023-09-01",
    "2024-03-01",
    "2024-03-10T05:30",
    "2024-11-03T04:00",
    "2024-10-01",
]
_DATE_STRINGS = [
    *(
        "2025-01-05 10:00:00",
        "2025-01-05T10:00:00Z",
        "2025-01-05T07:00:00-03:00",
        " 2025-01-31 ",
    ),
    *(
        "2025-01-31 23:59:59.999999",
        "2024-12-31T23:30:00-01:00",
        "2024-11-03 01:30:00",
        None,
    ),
    *("", "n/a", "31/01/2025 10:00", "2025-02-30", "10:30:00"),
]
_AMOUNT_STRINGS = [
    "12.50",
    "12.5",
    "+12.50",
    "1.25E+01",
    " -3 ",
    ".5",
    "12,50",
    "$5",
    "1d",
    "",
    None,
]
_COUNT_STRINGS = [
    "3",
    "3.0",
    "2.7",
    "-1.7",
    "03",
    " 1 ",
    "3x",
    "2147483648",
    "none",
    "",
    None,
]
_DECLARED_TYPES = {
    "transaction_id": ["bigint", "int", "INT"],
    "merchant_id": ["string"],
    "purchase_date": ["string", "timestamp", "date"],
    "purchase_amount": ["float", "double", "decimal(12,2)", None],
    "installments": ["int"],
    "CATEGORY": ["String"],
    "city_id": ["int"],
    "state_id": ["int"],
}
_CSV_LINES = [
    *(
        "A1,Plain,007,2025-01-01",
        'A2,"Comma, Inc",,',
        'A3," ",""',
        "A4",
        " A5 , x ,1,2,3,4",
    ),
    *(
        'A6,"say \\"hi\\"",1,x',
        'A7,"ends in \\\\",1,x',
        "A8,back\\slash,1,x",
        ",,,",
        "#9,Café",
    ),
    *("", "   ", None),
]


def write_edge_case_tables(
    output_dir: Path, seed: int = 0, num_purchases: int = 900
) -> str:
    """Write all input tables to ``output_dir`` as Parquet and return the directory path."""
    generator = _EdgeCaseGenerator(seed, num_purchases)
    tables = {
        "card_transactions": generator.transactions(),
        "merchants": generator.merchants(),
        "transaction_feed": generator.feed(),
        "feed_files": generator.feed_files(),
        "transaction_changes": generator.transaction_changes(),
        "merchant_changes": generator.merchant_changes(),
        "merchant_csv_lines": generator.csv_lines(),
    }
    feed_types = dict.fromkeys(
        ("purchase_date", "purchase_amount", "installments"), pa.string()
    )
    for name, rows in tables.items():
        types = (
            {**_COLUMN_TYPES, **feed_types}
            if name == "transaction_feed"
            else _COLUMN_TYPES
        )
        schema = pa.schema(
            [(column, types.get(column, pa.string())) for column in rows[0]]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _utc(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int, num_purchases: int):
        super().__init__(seed)
        self.size = num_purchases

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def instant(self) -> datetime:
        if self.random() < 0.25:
            return _utc(self.choice(_BOUNDARY_TIMESTAMPS)) - timedelta(
                microseconds=self.choice([0, 1])
            )
        return _utc("2024-08-01") + timedelta(hours=4 * self.randrange(900))

    def purchase(self) -> dict:
        amount = "9999999999.99" if self.random() < 0.01 else self.choice(_AMOUNTS)
        return {
            "merchant_id": self.choice(
                self.choice(
                    [
                        _MERCHANT_IDS[:1],
                        _MERCHANT_IDS,
                        _MERCHANT_IDS + _EDGE_CASE_IDS * 3,
                    ]
                )
            ),
            "purchase_date": None if self.random() < 0.05 else self.instant(),
            "purchase_amount": amount and Decimal(amount),
            "installments": self.choice([None, -1, 0, 1, 1, 2, 3, 999]),
            "category": self.choice(_CATEGORIES),
            "city_id": self.choice(
                [None, -1, 0, 1, 1, 1, 2, 2**40, self.randrange(3, 60)]
            ),
            "state_id": self.choice([None, -1, 0, 7, 7]),
        }

    def transactions(self) -> list[dict]:
        rows = []
        for _ in range(self.size):
            row = {"transaction_id": self.randrange(-3, self.size), **self.purchase()}
            hours = self.choice([-1, 0, 2, 72, 1000])
            delay = timedelta(hours=hours, microseconds=self.choice([0, 0, 1]))
            received_at = (row["purchase_date"] or self.instant()) + delay
            rows.append(
                {**row, "received_at": received_at, "memo": self.choice([None, "a\nb"])}
            )
        amended_rows = [{**row, **self.purchase()} for row in rows[::20]]
        return self.repeated(rows + amended_rows)

    def merchants(self) -> list[dict]:
        rows = [
            {
                "merchant_id": self.choice(_MERCHANT_IDS[:34] + [None, "", " "]),
                "merchant_name": name,
                "sector_code": self.choice(["007", "7", "-1", "", None]),
                "contract_no": self.choice(["1", "4294967296"]),
                "fee_rate": self.choice(["1", "1.0", "2.95", ""]),
                "opened_on": self.choice(["2024-02-29", "2023-01-01", None]),
                "is_online": self.choice(["true", "True", "FALSE"]),
                "terminal_count": self.choice(["1", "01", "12,5"]),
                "about": None,
            }
            for name in _MERCHANT_NAMES + self.choices(_MERCHANT_NAMES, k=15)
        ]
        return self.repeated(rows)

    def feed(self) -> list[dict]:
        rows = []
        for line_no in range(self.size // 4):
            file_id = self.randrange(45)
            received_at = _utc("2025-01-01") + timedelta(
                days=file_id - self.choice([0, 0, 3])
            )
            raw_fields = {
                "purchase_date": self.choice(_DATE_STRINGS),
                "purchase_amount": self.choice(_AMOUNT_STRINGS),
                "installments": self.choice(_COUNT_STRINGS),
            }
            transaction_id = self.size + self.randrange(-80, 80)
            row = {"transaction_id": transaction_id, **self.purchase(), **raw_fields}
            rows.append(
                {
                    **row,
                    "file_id": file_id,
                    "line_no": line_no,
                    "received_at": received_at,
                }
            )
        return self.repeated(rows)

    def layout(self) -> list[dict] | None:
        if self.random() < 0.15:
            return self.choice(
                [None, [], [None, {"column_name": None, "data_type": "int"}]]
            )
        entries = [
            {"column_name": name, "data_type": self.choice(types[:1] * 8 + types)}
            for name, types in _DECLARED_TYPES.items()
            if self.random() < 0.98
        ]
        if self.random() < 0.2:
            extra_column = self.choice(["City_id", "É", ""])
            entries.append({"column_name": extra_column, "data_type": "bigint"})
        return self.sample(entries, len(entries))

    def feed_files(self) -> list[dict]:
        return [
            {
                "file_id": file_id,
                "acquirer": self.choice(["a", "a", "A", ""]),
                "business_date": date(2025, 1, 20) + timedelta(days=self.randrange(20)),
                "delivered_at": _utc("2025-02-10") + timedelta(hours=self.randrange(2)),
                "declared_rows": self.choice([None, 0, 4, 5, 6]),
                "declared_columns": self.layout(),
            }
            for file_id in range(3, 70)
        ]

    def transaction_changes(self) -> list[dict]:
        rows = [
            {
                "change_id": change_id,
                "transaction_id": self.size + self.randrange(-100, 20),
                "op": self.choice(["upsert", "upsert", "delete", "DELETE"]),
                "changed_at": _utc("2025-01-01") + timedelta(days=self.randrange(3)),
                **self.purchase(),
            }
            for change_id in range(self.size // 4)
        ]
        return self.repeated(rows)

    def merchant_changes(self) -> list[dict]:
        ids = _MERCHANT_IDS[:1] * 25 + _MERCHANT_IDS + [""]
        successors = [None, "", "M05"]
        edits = [
            (self.choice(ids), self.instant(), self.choice(successors))
            for _ in range(150)
        ]
        chain = zip(_MERCHANT_IDS[10:28], _MERCHANT_IDS[11:29])
        cycles = [("M30", "M31"), ("M31", "M32"), ("M32", "M31"), ("M33", "M33")]
        takeovers = [
            (old_id, _utc("2024-12-31"), new_id) for old_id, new_id in (*chain, *cycles)
        ]
        rows = [
            {
                "change_id": change_id,
                "merchant_id": merchant_id,
                "op": self.choice(["upsert", "upsert", "delete"]),
                "changed_at": changed_at,
                "merchant_name": self.choice(_MERCHANT_NAMES[:5]),
                "successor_id": successor_id,
            }
            for change_id, (merchant_id, changed_at, successor_id) in enumerate(
                edits + takeovers
            )
        ]
        return self.repeated(rows)

    def csv_lines(self) -> list[dict]:
        header = "merchant_id,merchant_name,sector_code,opened_on"
        files = {
            "a.csv": _CSV_LINES,
            "_b c.csv": self.choices(_CSV_LINES, k=9),
            "empty.csv": [],
        }
        return [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in files.items()
            for line_no, text in enumerate([header, *lines], start=1)
        ]
