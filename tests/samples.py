"""Sample test data and row factories. All companies, products and figures are fictional."""

import csv
import io
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from specworth.schema import (
    COMPONENTS,
    FEED_SCHEMA,
    NUMERIC_COLUMN_TYPES,
    REQUEST_SCHEMA,
    SALES_COLUMNS,
    SALES_SCHEMA,
)
from specworth.sources.tables import SCHEMAS, table_path

HEADER = ",".join(SALES_COLUMNS)
SAMPLE_CSV_LINES = [
    "Acme,Notebook,15.6,1920x1080,i5,8GB,256GB SSD,HD 620,Windows,1.9kg,50000,2021,10",
    "Acme,Notebook,15.6,1920x1080,i7,16GB,512GB SSD,HD 620,Windows,2.0kg,70001,2022,20",
    "Acme,Gaming,17.3,3840x2160,i7,16GB,512GB SSD,GTX 1060,Windows,3.1kg,120000,2022,5",
    "Bolt,Ultrabook,13.3,2560x1600,i5,8GB,256GB SSD,Iris 640,macOS,1.3kg,90000,2020,3",
    "Bolt,Ultrabook,13.3,2560x1600,i7,16GB,512GB SSD,Iris 640,macOS,1.4kg,110000,2021,8",
    "Bolt,Notebook,15.6,1920x1080,i5,8GB,256GB SSD,HD 620,Linux,2.1kg,40000,2020,4",
    "Bolt,Notebook,15.6,1920x1080,i5,8GB,512GB SSD,HD 620,Windows,2.1kg,45000,2021,7",
    "Crux,Netbook,11.6,1366x768,Celeron,4GB,64GB Flash,HD 400,Linux,1.1kg,15000,2022,40",
]
SAMPLE_SALES_ROWS = [
    {
        name: int(field) if name in NUMERIC_COLUMN_TYPES else field
        for name, field in zip(SALES_COLUMNS, line.split(","))
    }
    for line in SAMPLE_CSV_LINES
]
BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=UTC)


def make_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    """Build an Arrow table with ``schema``, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from mappings keyed by column name or from positional tuples."""
    columns = StructType.fromDDL(schema).names
    records = (
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(records, schema))


def make_sale(**overrides) -> dict:
    """Return the first sample sales row with the given column overrides."""
    return {**SAMPLE_SALES_ROWS[0], **overrides}


def make_sales_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, SALES_SCHEMA)


def make_requests_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one request per override mapping from the first sample row, with IDs starting at 1."""
    rows = (
        make_sale(request_id=request_id, requested_at=BASE_TIMESTAMP, company=None)
        | dict(override)
        for request_id, override in enumerate(overrides, 1)
    )
    return make_df(spark, rows, REQUEST_SCHEMA)


def make_message(
    message_id: int, record_id: int | None, hour: int | None, **overrides
) -> dict:
    """Build a feed message reported ``hour`` hours after ``BASE_TIMESTAMP``."""
    return make_sale(
        message_id=message_id,
        received_at=BASE_TIMESTAMP + timedelta(days=1, minutes=message_id),
        record_id=record_id,
        reported_at=None if hour is None else BASE_TIMESTAMP + timedelta(hours=hour),
        **overrides,
    )


def make_feed_df(spark: SparkSession, messages: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, messages, FEED_SCHEMA)


def write_export(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


# Candidate values per column, most common first. Some are deliberately misspelt or corrupted.
_EDGE_CASE_VALUES = {
    "company": [
        "Acmee",
        "Boltz",
        "Crux, Ltd",
        " acmee",
        "Acmie",
        "",
        "Ｚeta",
        "🚀 Labs",
        "a|b\\c",
    ],
    "type_name": ["Notebook A1", "Gaming B2", "notebook a1", "", 'The "One"'],
    "inches": ["15.6", "14", "14.0", '14"', "15,6"],
    "screen_resolution": ["1920x1080", "Touch 2560x1440", "1920×1080", "long " * 600],
    "cpu": [
        "Tern T5 2.1GHz",
        "Tern T7 2.8GHz",
        "tern t5\N{NO-BREAK SPACE}2.1ghz",
        "?",
        "overhead",
    ],
    "ram": ["8GB", "16GB", "8 gb", "8ＧＢ", "  "],
    "memory": ["256GB SSD", "256GB SSD + 1TB HDD", "8GB", ""],
    "gpu": ["Ember 330", "Flare 960", "Ember™ 330"],
    "op_sys": ["Panorix 9", "No OS", "Panorix 9 | dual boot", "Panorix 9\\trial"],
    "weight": ["1.9kg", "3kg", "?"],
    "year": [2025, 2024, 2022, 2021, 999],
}


def _make_edge_case_sale(rng: random.Random) -> dict:
    row = {
        name: rng.choices(
            values, [1 / rank**3 for rank in range(1, len(values) + 1)]
        )[0]
        for name, values in _EDGE_CASE_VALUES.items()
    }
    row["company"] = rng.choice(
        [row["company"], rng.choice(_EDGE_CASE_VALUES["company"])]
    )
    row["year"] = rng.choice(_EDGE_CASE_VALUES["year"])
    prices = [rng.randrange(30_000, 90_000), 0, -1, 900_001]
    row["price"] = rng.choices(prices, [20, 1, 1, 1])[0]
    row["sales"] = rng.choices([rng.randrange(1, 40), 0, -7, 59_000], [30, 2, 2, 1])[0]
    return {name: None if rng.random() < 0.03 else value for name, value in row.items()}


def _make_edge_case_sales(rng: random.Random) -> list[dict]:
    rows = [_make_edge_case_sale(rng) for _ in range(700)]
    return [
        *rows,
        *rows[:20],
        *[make_sale(company="Acmee", year=2024)] * 300,
        {},
        {},
        make_sale(company="No price", price=None, cpu="Never priced"),
        make_sale(company="No year", year=None),
        make_sale(company="No sales", sales=None),
        make_sale(company="Gone quiet", year=2021),
        make_sale(company="Gone quiet", year=2022, price=None),
        make_sale(company="Returns", sales=-3),
        make_sale(company="Returns", sales=-4, year=2022),
        *(
            make_sale(company=f"Tie {n}", type_name=model)
            for n in range(6)
            for model in "AB"
        ),
        *(make_sale(company=f"Solo {n}") for n in range(3)),
    ]


def to_csv_line(row: Mapping) -> str:
    """Serialize a sales row as a CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        row.get(name) for name in SALES_COLUMNS
    )
    return buffer.getvalue()


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    valid_line = SAMPLE_CSV_LINES[0]
    malformed_lines = [
        "",
        "   ",
        "\t",
        HEADER,
        HEADER.upper(),
        f"{valid_line},",
        f'"{valid_line}',
        valid_line.replace("i5", '"i5"x'),
        valid_line.replace("50000", "5e4"),
        valid_line.replace("50000", '" +50000 "'),
        valid_line.replace("2021", "2147483648"),
        valid_line.replace("2021", "२०२१"),
        f"{valid_line}\N{LINE SEPARATOR}",
    ]
    files = {
        -1: [HEADER],
        0: [
            HEADER,
            *malformed_lines,
            *(to_csv_line(_make_edge_case_sale(rng)) for _ in range(200)),
        ],
        7: [HEADER.upper(), *SAMPLE_CSV_LINES, HEADER.upper(), *SAMPLE_CSV_LINES],
        8: [*SAMPLE_CSV_LINES, valid_line],
        9: [
            f"\N{BYTE ORDER MARK}{HEADER}",
            valid_line,
            HEADER,
            f"\N{BYTE ORDER MARK}{HEADER}",
        ],
        10**12: ["", HEADER, valid_line],
    }
    return [
        {"file_id": file_id, "line_no": 3 * position, "line": line}
        for file_id, lines in files.items()
        for position, line in enumerate(lines, 1)
    ]


def _make_edge_case_requests(rng: random.Random) -> list[dict]:
    configs = [
        *(_make_edge_case_sale(rng) for _ in range(150)),
        *[make_sale(company=None)] * 70,
        {},
        make_sale(cpu="Never priced"),
        make_sale(cpu="Never sold", gpu="Never sold"),
        make_sale(company="No price"),
        make_sale(company="Never heard of"),
        make_sale(company="ACMEX"),
        make_sale(inches="14.1", ram="9 GB"),
    ]
    timestamps = [
        None,
        *(
            BASE_TIMESTAMP + timedelta(hours=hours)
            for hours in (-0.001, 0, 23.999, 24, 300)
        ),
    ]
    return [
        {**config, "request_id": request_id, "requested_at": rng.choice(timestamps)}
        for request_id, config in enumerate(configs)
    ]


def _make_edge_case_feed(rng: random.Random) -> list[dict]:
    return [
        make_message(
            message_id,
            rng.choices([rng.randrange(80), 0, None], [12, 6, 1])[0],
            rng.choice([None, 1, 2, 3, 4]),
            withdrawn=rng.choice([True, False, False, None]),
            **_make_edge_case_sale(rng) | {"year": rng.choice([2026, 2025, None])},
        )
        for message_id in range(300)
    ]


def _make_edge_case_scenarios() -> list[dict]:
    scenarios = {
        "usual": [15, 10, 20, 10, 10, 15, 5],
        "usual again": [15, 10, 20, 10, 10, 15, 5],
        "nothing": [0] * 7,
        "all processor": [0, 0, 100, 0, 0, 0, 0],
        "too much": [15] * 7,
        "far too much": [2**31 - 1] * 7,
        "negative": [-1, 10, 10, 10, 10, 10, 10],
        "unfinished": [None, 10, 10, 10, 10, 10, 10],
    }
    return [
        {
            "scenario": name,
            **{f"{c}_pct": percent for c, percent in zip(COMPONENTS, shares)},
        }
        for name, shares in scenarios.items()
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all five tables in random row order, with a hot key in about a third of the rows."""
    rng = random.Random(seed)
    tables = {
        "laptop_sales": _make_edge_case_sales(rng),
        "laptop_csv_lines": _make_edge_case_lines(rng),
        "laptop_configs": _make_edge_case_requests(rng),
        "laptop_feed": _make_edge_case_feed(rng),
        "share_scenarios": _make_edge_case_scenarios(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
