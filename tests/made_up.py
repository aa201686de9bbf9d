"""Generators for small tables of edge-case rows. All names, numbers and corrupted values are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelmend.functions.calendar import MONTHS
from panelmend.plans import schema
from panelmend.plans.inputs import TABLE_SCHEMAS

EM_SPACE = "\N{EM SPACE}"
EMOJI = "\N{GRINNING FACE}"

# Skewed so that one customer has a third of all rows. The last two IDs sort differently in UTF-16 than by code point.
CUSTOMER_IDS = ["pool"] * 12 + [
    None,
    None,
    "",
    "NA",
    "c1 ",
    "C1",
    *(f"c{n}" for n in range(16)),
    "\N{FULLWIDTH TILDE}",
    EMOJI,
]
EDGE_CASE_NUMBERS = [
    None,
    None,
    "",
    " ",
    "_",
    ".",
    "1.2.3",
    "7d",
    "inf",
    "NaN",
    "0x10",
    "1e999",
    "1_000",
    "12,5",
    "4\xa0",
]
EDGE_CASE_NUMBERS += [
    "-0",
    "-3",
    "+4",
    " 5 ",
    "6\n",
    "4.5",
    "5.5",
    ".5",
    "3.",
    "1e1",
    "28_",
    "__7500__",
    "2.675",
    "9" * 25,
]
TEXT_VALUES_BY_COLUMN = {
    "month_name": [*MONTHS, *MONTHS, None, "JUNE", "Marzo", ""],
    "full_name": [
        None,
        "",
        "99",
        "ann j.r.mcDONALD-7",
        "José o'neil",
        'A "B", C\\',
        "x\ny\r\nz",
        f"{EM_SPACE}a\xa0b{EMOJI}",
    ],
    "ssn": [
        None,
        "",
        "#x%8",
        "000-00-0000",
        "007-00-1234",
        *(f"9{n:02d}-00-1234" for n in range(400)),
    ],
    "occupation": [
        None,
        "",
        " ",
        "____",
        "Valor ausente",
        "Valor_ausente_",
        "Data__Analyst",
        "\tBaker\xa0",
        "Baker",
    ],
    "type_of_loan": [
        None,
        "",
        "No Loan",
        "A Loan",
        "A Loan, A Loan, and B Loan",
        " and  and C ,,and",
        "\tD",
    ],
    "credit_mix": [None, "", "_", "Good", " Good\xa0", "Bad*", "Standard"],
    "credit_history_age": [
        None,
        None,
        "5 Years",
        "2 years and 1 months",
        f"{'9' * 20} Years 1 Month",
        "3 Months, 1\xa0Year",
    ]
    + [
        f"{years} Years and {months} Months" for years in (1, 22) for months in range(4)
    ],
    "payment_of_min_amount": [None, "No", "Yes", "NM", "yes", "Yes "],
    "payment_behaviour": [
        None,
        "!@9#",
        "Valor ausente",
        "Low_spent",
        "High_spent, often",
    ],
    "credit_score": [None, "", "good", *schema.SCORE_CLASSES, *schema.SCORE_CLASSES],
}
HEADER = [name.title() for name in schema.HEADER_NAMES.values()]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table that the queries read, keyed by table name."""
    rng = random.Random(seed)
    return {
        "credit_train": _generate_extract(rng, 200),
        "credit_test": _generate_extract(rng, 90),
        "credit_updates": _generate_updates(rng),
        "landing_lines": _generate_lines(rng),
        "prior_personal": [
            _generate_cleaned_row(rng, schema.PERSONAL_SCHEMA, customer_id)
            for customer_id in ["pool", "", "NA", "gone", *CUSTOMER_IDS[20:]]
        ],
        "prior_banking": _add_duplicates(
            rng,
            [
                _generate_cleaned_row(
                    rng, schema.BANKING_SCHEMA, rng.choice(CUSTOMER_IDS)
                )
                for _ in range(250)
            ],
        ),
        "events": _generate_events(rng),
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as a Parquet file in `data_dir` and return the directory path."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(data_dir)


def write_rows(path: Path, rows: list[dict], table_schema: StructType) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table_schema)), path)


def make_df(
    spark: SparkSession, rows: list, table_schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from tuples or dicts via Arrow, so Spark can read it without starting Python workers."""
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    rows = [
        row if isinstance(row, dict) else dict(zip(table_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(table_schema)), table_schema
    )


def _generate_record(rng: random.Random) -> dict:
    numbers = (
        EDGE_CASE_NUMBERS
        + [
            str(n)
            for n in (0, 1, 2, 2, 2, 2, 3, 10, 11, 20, 25, 28, 29, 30, 56, 57, 100)
        ]
        * 2
    )
    record = {
        column: rng.choice(TEXT_VALUES_BY_COLUMN.get(column, numbers))
        for column in schema.RAW_COLUMNS
    }
    return record | {
        "id": rng.choice([None] * 9 + ["", *map(str, range(120))]),
        "customer_id": rng.choice(CUSTOMER_IDS),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_extract(rng: random.Random, n_records: int) -> list[dict]:
    rows = _add_duplicates(rng, [_generate_record(rng) for _ in range(n_records)])
    return [
        row | {"row_no": number * 10**9}
        for row, number in zip(rows, rng.sample(range(-50, 400), len(rows)))
    ]


def _generate_updates(rng: random.Random) -> list[dict]:
    def generate_timestamp() -> datetime:
        return datetime(2026, 3, 27) + timedelta(
            hours=12 * rng.randrange(8), microseconds=rng.randrange(2)
        )

    rows = [
        _generate_record(rng)
        | {
            "update_id": update_id,
            "changed_at": rng.choice([None, *[generate_timestamp()] * 5]),
            "received_at": generate_timestamp(),
        }
        for update_id in range(90)
    ]
    return _add_duplicates(
        rng,
        rows + [rows[0] | {"update_id": 99, "id": "new", "customer_id": "newcomer"}],
    )


def _generate_lines(rng: random.Random) -> list[dict]:
    records = [dict(zip(HEADER, _generate_record(rng).values())) for _ in range(30)]
    headers = {
        "test-0.csv": HEADER[:-1],
        "train-0.csv": HEADER,
        "train/1 =%.csv": [
            *reversed(HEADER),
            "Branch_Code",
            "AGE",
            "a.b `c`",
            "Src",
            "",
        ],
        "007": HEADER[1:],
    }
    malformed_lines = ["", ",", '"', 'a,"b""', '1,x"y,"a"b"c,"d,e"', "," * 40, " "]
    lines = []
    for day in (date(2026, 1, 5), date(2026, 1, 6), date(2026, 1, 9)):
        for file_name, header in headers.items():
            rows = [
                record | rng.choice([{}, {}, {"Age": str(day.day)}])
                for record in rng.sample(records, 8)
            ]
            csv_lines = [
                _to_csv_line([row.get(column, "x") for column in header])
                for row in rows
            ] + malformed_lines
            lines += [
                (day, file_name, text)
                for text in [
                    _to_csv_line(header),
                    *rng.sample(csv_lines, len(csv_lines)),
                ]
            ]
        lines.append((day, "header-only.csv", '"ID",Lone'))
    rows = [
        dict(zip(schema.LINES_SCHEMA.names, (3 * index - 40, *line)))
        for index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _to_csv_line(fields: list[str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n").replace("\n", " ")


def _generate_cleaned_row(
    rng: random.Random, table_schema: StructType, customer_id: str | None
) -> dict:
    raw_names = {name: raw for raw, name in schema.PANEL_NAMES.items()}
    numbers_by_type = {
        schema.WHOLE: [None, -1, 0, 0, 1, 2, 11, 29, 30, 57],
        schema.REAL: [None, 0.0, -0.0, -2.5, 1e-7, 0.1 + 0.2, 12345678.9],
    }
    row = {
        field.name: rng.choice(
            numbers_by_type.get(field.dataType)
            or TEXT_VALUES_BY_COLUMN.get(raw_names[field.name], [None, "NA", " 007 "])
        )
        for field in table_schema
    }
    return row | {schema.CUSTOMER: customer_id}


def _generate_events(rng: random.Random) -> list[dict]:
    def generate_event() -> dict:
        return {
            "event_id": rng.randrange(40),
            "ts": rng.choice(
                [None, *(datetime(2026, 1, 1, microsecond=n) for n in range(9))]
            ),
            "user_id": rng.choice([None, 0, 0, 0, 1, 2, 3, 4, 5]),
            "value": rng.choice(
                [
                    None,
                    float("nan"),
                    -1.0,
                    101.0,
                    0.0,
                    100.0,
                    rng.uniform(0, 100),
                    rng.uniform(0, 100),
                ]
            ),
        }

    duplicates = [generate_event() | {"user_id": 0, "value": None}] * 40
    return _add_duplicates(rng, [generate_event() for _ in range(80)] + duplicates)
