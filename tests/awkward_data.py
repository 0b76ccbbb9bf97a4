"""Generate small edge-case input tables with ties, nulls, duplicates, extreme values and malformed text.

All names, amounts and corrupted fields are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lapsewise import schemas

AS_OF_DATE = date(2024, 3, 30)
AS_OF_TIMESTAMP = datetime(2024, 3, 30, 12, tzinfo=timezone.utc)
SKEWED_CUSTOMER_ID = 7

_KEY = pa.int64()
_REAL = pa.float64()
_TEXT = pa.string()
SCHEMAS = {name: to_arrow_schema(schema) for name, schema in schemas.TABLES.items()} | {
    "lineitem": pa.schema(
        {
            "l_orderkey": _KEY,
            "l_partkey": _KEY,
            "l_quantity": _REAL,
            "l_extendedprice": _REAL,
            "l_discount": _REAL,
        }
    ),
    "orders": pa.schema(
        {"o_orderkey": _KEY, "o_custkey": _KEY, "o_orderdate": pa.timestamp("us")}
    ),
    "part": pa.schema({"p_partkey": _KEY, "p_retailprice": _REAL}),
    "customer": pa.schema(
        {
            "c_custkey": _KEY,
            "c_name": _TEXT,
            "c_nationkey": pa.int32(),
            "c_mktsegment": _TEXT,
        }
    ),
    "nation": pa.schema(
        {"n_nationkey": pa.int32(), "n_name": _TEXT, "n_regionkey": pa.int32()}
    ),
    "region": pa.schema({"r_regionkey": pa.int32(), "r_name": _TEXT}),
}

CUSTOMER_IDS = [*range(1, 121), 0, -5, -(2**63), 2**63 - 1]
BOUNDARY_AGES_DAYS = [
    0,
    1,
    29,
    30,
    31,
    59,
    60,
    61,
    89,
    90,
    91,
    120,
    121,
    179,
    180,
    181,
    182,
    270,
    271,
    360,
    361,
    365,
    366,
    800,
]
AMOUNTS = [
    None,
    None,
    "0",
    "0.0001",
    "0.0049",
    "0.005",
    "-0.005",
    "0.01",
    "10",
    "10",
    "-10",
    "50",
    "80",
    "100",
    "100",
    "100.01",
    "50.005",
    "120",
    "33.3333",
]
EXTREME_AMOUNTS = ["99999999999999.9999", "-99999999999999.9999"]
NAMES = [
    None,
    "",
    " ",
    "Ada",
    "ada",
    " Ada ",
    'Bo "B", Ltd',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "tab\t",
    "NULL",
    "#1",
    "\xe9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    "\ufeffmark",
    "x" * 1500,
]
SEGMENTS = [None, "", "Home", "home", "Trade"]
REGIONS = [
    None,
    "",
    "North",
    "north",
    "a/b=c%20",
    "__HIVE_DEFAULT_PARTITION__",
    "r" * 300,
]
STATES = [None, "", "East", "West", "Mid"]
CITIES = [None, "", *(f"Town {n}" for n in range(12))]

RAW_IDS = [
    None,
    "",
    " ",
    "007",
    " 7\t",
    "+7",
    "-7",
    "7.0",
    "1e3",
    "\xa07",
    "\u0667",
    "NULL",
    "9" * 18,
    "1" + "0" * 18,
    "7\n7",
]
RAW_DATES = [
    None,
    "",
    "2/29/2024",
    "2/29/2023",
    "02/03/2024",
    " 1/1/2023\r\n",
    "13/1/2024",
    "0/1/2024",
    "1/0/2024",
    "12/31/1899",
    "1/1/24",
    "2024-01-01",
    "001/1/2024",
    "1/1/2024 10:00",
    "4/31/2023",
]
RAW_AMOUNTS = [
    None,
    "",
    " 5 ",
    "+5",
    "-0",
    "5.",
    ".5",
    "1,000",
    "$5",
    "(5)",
    "NaN",
    "1e2",
    "0.00005",
    "-0.00005",
    "0.000049999",
    "9999999999999.99995",
    "1" + "0" * 13,
    "1." + "4" * 60,
    "--5",
]


def _random_amount(rng: random.Random) -> Decimal | None:
    text = rng.choice(EXTREME_AMOUNTS if rng.random() < 0.01 else AMOUNTS)
    return None if text is None else Decimal(text)


def _random_attributes(rng: random.Random) -> tuple:
    return tuple(rng.choice(values) for values in (SEGMENTS, REGIONS, STATES, CITIES))


def _random_customer_id(rng: random.Random) -> int:
    return SKEWED_CUSTOMER_ID if rng.random() < 0.3 else rng.choice(CUSTOMER_IDS)


def _random_past_date(rng: random.Random) -> date:
    return AS_OF_DATE - timedelta(
        rng.choice(BOUNDARY_AGES_DAYS) if rng.random() < 0.6 else rng.randrange(500)
    )


def _maybe_edge_case(
    rng: random.Random, default, edge_cases=(None,), probability: float = 0.05
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def order_lines(rng: random.Random) -> list[tuple]:
    rows = [
        (SKEWED_CUSTOMER_ID, "Till", 1, AS_OF_DATE, None, None, None, None, None, None)
    ]
    for order_id in [*range(-3, 480), -(2**63), 2**63 - 1]:
        customer_id = _random_customer_id(rng)
        order_date = _random_past_date(rng)
        for _ in range(rng.choice([1, 1, 1, 2, 4])):
            line_customer_id = _maybe_edge_case(rng, customer_id, CUSTOMER_IDS)
            line_date = _maybe_edge_case(
                rng, order_date, [_random_past_date(rng)], 0.15
            )
            line = (
                line_customer_id,
                rng.choice(NAMES),
                order_id,
                line_date,
                _random_amount(rng),
                _random_amount(rng),
                *_random_attributes(rng),
            )
            rows += [line] * rng.choice([1, 1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def generate_raw_row(rng: random.Random) -> tuple:
    order_date = _random_past_date(rng)
    return (
        _maybe_edge_case(rng, str(rng.randrange(1, 30)), RAW_IDS, 0.15),
        rng.choice(NAMES),
        _maybe_edge_case(rng, str(rng.randrange(1, 60)), RAW_IDS, 0.15),
        _maybe_edge_case(
            rng,
            f"{order_date.month}/{order_date.day}/{order_date.year}",
            RAW_DATES,
            0.2,
        ),
        *(
            _maybe_edge_case(rng, rng.choice(AMOUNTS), RAW_AMOUNTS, 0.3)
            for _ in range(2)
        ),
        *_random_attributes(rng),
    )


def format_csv_record(fields, rng: random.Random) -> str:
    def format_field(field: str | None) -> str:
        text = field or ""
        needs_quotes = any(char in text for char in ',"\r\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(map(format_field, fields))


def order_files(rng: random.Random) -> list[tuple]:
    header = schemas.LINE_COLUMNS
    invalid_headers = [
        header[:9],
        (*header, None),
        header[::-1],
        (" customer_id", *header[1:]),
        generate_raw_row(rng),
    ]
    rows = []
    for delivery_id in rng.sample(range(1000), 70):
        records = [""] * rng.choice([0, 0, 0, 2]) + [
            format_csv_record(_maybe_edge_case(rng, header, invalid_headers, 0.15), rng)
        ]
        for _ in range(rng.choice([0, 3, 12])):
            row = generate_raw_row(rng)
            fields = _maybe_edge_case(
                rng,
                row,
                [row[:9], (*row, None), ("Total: 3",), (" ",), (None,), (None,) * 10],
                0.2,
            )
            records += [format_csv_record(fields, rng)] * rng.choice([1, 1, 2])
        line_ending = rng.choice(["\n", "\r\n"])
        content = (
            rng.choice(["", "\ufeff"])
            + line_ending.join(records)
            + rng.choice(["", line_ending])
        )
        arrival_time = AS_OF_TIMESTAMP + timedelta(hours=rng.randrange(3))
        content = _maybe_edge_case(rng, content, [None, "", "\ufeff", "\n\n"], 0.15)
        rows.append(
            (delivery_id, f"orders {rng.randrange(40)}.csv", arrival_time, content)
        )
    return rows


def partner_exports(rng: random.Random) -> list[tuple]:
    column_names = [*schemas.PARTNER_HEADERS.values(), "State", None]
    rows = []
    for export_id in range(40):
        header = rng.sample(column_names, len(column_names))
        header = _maybe_edge_case(
            rng,
            header,
            [
                [*header, "Town"],
                column_names[1:],
                [name and name.lower() for name in column_names],
            ],
            0.2,
        )
        records = [format_csv_record(header, rng)]
        for _ in range(rng.choice([0, 5, 25])):
            values = dict(zip(column_names, generate_raw_row(rng)))
            values["Ordered"] = values["Ordered"] and values["Ordered"].replace(
                "/", _maybe_edge_case(rng, ".", "/x")
            )
            row = [values.get(name, "paid") for name in header]
            records += [
                format_csv_record(
                    _maybe_edge_case(rng, row, [row[1:], [*row, None]], 0.1), rng
                )
            ] * rng.choice([1, 1, 2])
        content = rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(records)
        rows.append(
            (
                export_id,
                f"shop {export_id % 30}.csv",
                _maybe_edge_case(rng, content, [None, ""], 0.1),
            )
        )
    return rows


def order_feed(rng: random.Random) -> list[tuple]:
    rows = []
    for event_id in rng.sample(range(5000), 420):
        event_type = _maybe_edge_case(
            rng,
            rng.choice(["placed", "placed", "amended", "cancelled"]),
            [None, "PLACED", "test"],
        )
        event_time = AS_OF_TIMESTAMP + timedelta(
            hours=12 * rng.randrange(140), microseconds=rng.choice([0, 0, 1, -1])
        )
        sent_time = event_time + timedelta(
            hours=rng.choice([0, 24, 900]), microseconds=rng.choice([0, 1])
        )
        amounts = [
            _maybe_edge_case(
                rng, {"sales": _random_amount(rng), "profit": _random_amount(rng)}
            )
            for _ in range(rng.randint(1, 3))
        ]
        payload = (
            _maybe_edge_case(
                rng,
                _maybe_edge_case(rng, _random_customer_id(rng), range(200, 210), 0.1),
            ),
            rng.choice(NAMES),
            _maybe_edge_case(
                rng,
                _maybe_edge_case(rng, event_time.date(), [_random_past_date(rng)], 0.3),
            ),
            *_random_attributes(rng),
            _maybe_edge_case(rng, amounts, [None, []]),
        )
        if event_type == "cancelled" and rng.random() < 0.8:
            payload = (None,) * len(payload)
        event = (
            event_id,
            event_type,
            _maybe_edge_case(rng, event_time),
            sent_time,
            _maybe_edge_case(rng, rng.randrange(300, 560)),
            *payload,
        )
        rows += [event] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def campaigns() -> list[tuple]:
    window_days = [30, None, 14, 60, 0, -3, 2**31 - 1, 200, 30, 30]
    goals = ["offer", "offer", None, "Offer", "win-back"]
    return [
        (n, f"Campaign {n % 8}", goals[n % 5], None, None, days)
        for n, days in enumerate(window_days)
    ]


def campaign_contacts(rng: random.Random) -> list[tuple]:
    rows = []
    for contact_id in rng.sample(range(5000), 700):
        campaign_id = _maybe_edge_case(rng, rng.randrange(9), [None, 99])
        offset_half_days = rng.choice(
            [
                -2 * rng.choice(BOUNDARY_AGES_DAYS),
                rng.randrange(-1000, 0),
                rng.randrange(-60, 120),
            ]
        )
        contact_time = AS_OF_TIMESTAMP + timedelta(
            hours=12 * offset_half_days, microseconds=rng.choice([0, 0, -1])
        )
        assigned_arm = (
            "treated"
            if campaign_id == 8
            else rng.choice(["treated", "treated", "control"])
        )
        arm = _maybe_edge_case(rng, assigned_arm, [None, "Treated"])
        customer_id = _maybe_edge_case(rng, _random_customer_id(rng), [None, 200, 999])
        rows += [
            (
                contact_id,
                campaign_id,
                customer_id,
                _maybe_edge_case(rng, contact_time),
                arm,
                _random_amount(rng),
            )
        ] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def generate_warehouse_tables(rng: random.Random) -> dict[str, list[tuple]]:
    float_edge_cases = [
        None,
        float("nan"),
        float("inf"),
        1e30,
        9.995,
        1.005,
        -2.675,
        0.0,
        9999.995,
    ]
    midnight = datetime(2024, 3, 30)
    return {
        "region": [(0, "South"), (1, None)],
        "nation": [(0, " Land ", 0), (1, None, 1), (2, "Nowhere", 5)],
        "customer": [
            (
                n,
                rng.choice(NAMES),
                _maybe_edge_case(rng, n % 2, [None, 2], 0.1),
                rng.choice(SEGMENTS),
            )
            for n in range(30)
        ],
        "part": [
            (n, _maybe_edge_case(rng, 9.99, float_edge_cases, 0.4)) for n in range(20)
        ],
        "orders": [
            (
                n,
                _maybe_edge_case(rng, rng.randrange(32)),
                _maybe_edge_case(rng, midnight - timedelta(hours=rng.randrange(9000))),
            )
            for n in range(-20, 80)
        ],
        "lineitem": [
            (
                rng.randrange(-22, 82),
                _maybe_edge_case(rng, rng.randrange(21)),
                *(
                    _maybe_edge_case(rng, default, float_edge_cases, 0.2)
                    for default in (2.0, 25.55, 0.07)
                ),
            )
            for _ in range(300)
        ],
    }


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "order_lines": order_lines(rng),
        "orders_raw": [
            row
            for _ in range(500)
            for row in [generate_raw_row(rng)] * rng.choice([1, 1, 2])
        ],
        "order_files": order_files(rng),
        "order_feed": order_feed(rng),
        "campaigns": campaigns(),
        "campaign_contacts": campaign_contacts(rng),
        **generate_warehouse_tables(rng),
        "partner_exports": partner_exports(rng),
    }


def write_parquet_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write ``rows`` to a single Parquet file using the named input table's schema."""
    schema = SCHEMAS[table_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_data_dir(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per table to ``data_dir`` and return the directory path."""
    for table_name, rows in tables.items():
        write_parquet_file(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)
