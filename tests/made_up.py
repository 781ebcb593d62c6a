"""Small synthetic input tables covering edge cases. All values are generated for testing."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.queries.ingest import BRANCH_SCHEMA
from shelfcast.sources.tables import LINE_COLUMNS, SCHEMAS, create_small_dataframe

START_DATE = date(2023, 9, 1)
LAST_DAY_INDEX = 465
ALL_SCHEMAS = SCHEMAS | {
    "branch_series": ", ".join(f"{name} string" for name in BRANCH_SCHEMA.types)
}

WORDS = ("TEAL", "DOTTY", "CHRISTMAS", "HEART", "MUG", "JUG", "LANTERN", "12")
EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "?",
        "? ",
        "damaged",
        "écrasé",
        "123",
        "\u00a0\u2003",
        "Recount SHELF",
        "LENT OUT",
    ),
    *(
        "A and AND b",
        "AND MUG , JUG",
        "TEAL\tMUG\u3000SET\n",
        "CAFE\u0301 JUG",
        "CAFÉ JUG",
        "STRAßE MUG",
    ),
    *(
        "PK/ 6 LANTURN!!",
        "JUG USD 5 MK 2",
        "IT'S ${x} \\ 100%",
        "\U00010400\U00010401 LAMP",
        "Ａ LAMP",
    ),
    *(
        "LANTERM",
        "LANTERNS",
        "LANERN",
        "LANTREN",
        "NOTE " + "VERY LONG " * 600,
        "Q" * 700 + " MUG",
    ),
)
EDGE_CASE_PRICES = (
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    -1.5,
    0.00015,
    0.00025,
    2.00005,
    1234567.89,
)
EDGE_CASE_QUANTITIES = (
    0,
    -1,
    -3,
    500,
    501,
    20_000,
    20_001,
    -20_001,
    2**31 - 1,
    -(2**31),
)

TEXT_RULES = (
    (50, "fixup", "polka dot dot", "polka dot"),
    (10, "variation", "dotty", "polka dot dot"),
    (20, "regex", "^pk ?/? ?", "set of "),
    (25, "regex", " usd +", " $1"),
    (26, "regex", " mk ?[0-9]+$", " mk\\n"),
    (27, "regex", "", "never"),
    (28, "regex", "[!*]+", " "),
    (30, "spelling", "lanturn", "lantern"),
    (31, "spelling", "", "never"),
    (32, "spelling", "j.g", "never"),
    (40, "fixup", "it's ${x} \\", ", and "),
    (2**40, "fixup", "teal", ""),
)
EXCLUSION_RULES = (
    *(("code", "SHIP"), ("code", "SHIP"), ("code", "m"), ("anomaly", "PROMO")),
    *(("keyword", "RECOUNT"), ("keyword", "lent "), ("keyword", "m.g")),
)
CATEGORY_KEYWORDS = (
    *(
        (5, "tag", "drinkware", "mug"),
        (3, "tag", "soft light", "lantern"),
        (1, "tag", "drinkware", "jug"),
    ),
    *(
        (4, "tag", "festive", "christmas"),
        (7, "override", "gifts", "mug"),
        (6, "override", "festive", "mas"),
    ),
)
HOLIDAY_RANGES = (
    ("winter", date(2023, 12, 24), date(2024, 1, 2)),
    ("new year", date(2024, 1, 1), date(2024, 1, 1)),
    ("new year", date(2024, 1, 1), date(2024, 1, 1)),
    ("backwards", date(2024, 5, 9), date(2024, 5, 1)),
    ("harvest", date(2024, 9, 2), date(2024, 9, 2)),
    ("fair", date(2024, 11, 21), date(2024, 11, 22)),
    ("winter", date(2024, 12, 24), date(2025, 1, 2)),
)


def day(index: int) -> date:
    return START_DATE + timedelta(days=index)


def make_invoice_line(stock_code: str = "A", on: int = 0, **overrides) -> tuple:
    """Build an invoice line for a regular sale on day index ``on``; ``overrides`` replace column defaults."""
    noon = datetime.combine(day(on), time(12))
    defaults = dict(
        zip(
            LINE_COLUMNS,
            ("1", stock_code, "MUG", 1, noon, 1.0, "7", "Home"),
            strict=True,
        )
    )
    return tuple((defaults | {"received_ts": noon} | overrides).values())


def create_invoice_lines_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, SCHEMAS["invoice_lines"])


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table as two Parquet part files and return the directory. Omitted tables are written empty."""
    for name in ALL_SCHEMAS:
        for part in (0, 1):
            write_rows(
                data_dir / f"{name}.parquet" / f"{part}.parquet",
                name,
                tables.get(name, ())[part::2],
            )
    return str(data_dir)


def generate_edge_case_tables(
    seed: int = 1, first_day: int = 0
) -> dict[str, Sequence[tuple]]:
    rng = random.Random(seed)
    sale_days = _generate_sale_days(rng)
    lines = [
        row
        for row in _generate_invoice_lines(rng, sale_days)
        if row[4].date() >= day(first_day)
    ]
    codes = sorted({code.upper() for code in sale_days})
    return {
        "invoice_lines": lines,
        "sheet_rows": _generate_sheet_rows(rng, lines),
        "text_vectors": _vectors(seed, codes),
        "category_vectors": _vectors(seed + 1, codes),
        "product_catalog": _generate_catalog(rng, codes[1:]),
        "forecast_log": _generate_forecast_log(rng, codes),
        "branch_series": _generate_branch_cells(rng),
        "text_rules": TEXT_RULES,
        "exclusion_rules": EXCLUSION_RULES,
        "category_keywords": CATEGORY_KEYWORDS,
        "holiday_ranges": HOLIDAY_RANGES,
    }


def _generate_sale_days(rng: random.Random) -> dict[str, list[int]]:
    """Generate sale day indices per product, covering both sides of every threshold and some typical cases."""

    def sample_days(first: int, last: int, count: int) -> list[int]:
        trading_days = [
            index for index in range(first + 1, last) if day(index).weekday() != 6
        ]
        return [first, last, *rng.sample(trading_days, count - 2)]

    return {
        "HOT": sample_days(0, LAST_DAY_INDEX, 380) * 3,
        **{
            f"GRACE{first}": sample_days(first, LAST_DAY_INDEX - 3, 40)
            for first in (14, 15)
        },
        **{
            f"AGE{age}": sample_days(LAST_DAY_INDEX - age, LAST_DAY_INDEX, 22)
            for age in (29, 30, 88, 89, 119, 148, 149, 150)
        },
        **{
            f"IDLE{idle}": sample_days(3, LAST_DAY_INDEX - idle, 30)
            for idle in (180, 181, *range(200, 320, 10))
        },
        **{
            f"DAYS{count}": sample_days(1, LAST_DAY_INDEX - 9, count)
            for count in (19, 20)
        },
        **{
            code: sample_days(rng.randrange(60), LAST_DAY_INDEX - 12, 50)
            for code in ("007", "b2", "B2", "é1", "")
        },
        **{
            code: sample_days(20, LAST_DAY_INDEX - 2, 25)
            for code in ("Ａ", "\U00010400", "SHIP", "ship", "m", "M", "PROMO")
        },
        "NOPRICE": sample_days(4, LAST_DAY_INDEX, 25),
        "LATEPRICE": sample_days(40, LAST_DAY_INDEX, 25),
        "SEASON": sample_days(32, 110, 25),
        "SEASON1": [*sample_days(32, 110, 25), 150],
        "SEASON2": [*sample_days(32, 110, 25), 150, 151],
        "REVIVED": [5, 185, 366],
        "ONCE": [LAST_DAY_INDEX],
    }


def _generate_invoice_lines(
    rng: random.Random, sale_days: Mapping[str, Sequence[int]]
) -> list[tuple]:
    def maybe_pick_edge_case(edge_cases: Sequence, default: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.5 else default

    rows = []
    for code, days in sale_days.items():
        descriptions = [" ".join(rng.sample(WORDS, 3)) for _ in range(2)]
        for index in days:
            invoice_ts = datetime.combine(
                day(index), rng.choice([time(0), time(2, 30), time(12), time.max])
            )
            has_price = code != "NOPRICE" and (code != "LATEPRICE" or index > 200)
            values = {
                "invoice": f"{index}-{rng.randrange(3)}",
                "description": rng.choice(descriptions),
                "quantity": (
                    40
                    if code.startswith("SEASON") and index < 120
                    else rng.choice([1, 1, 2, 6, 12])
                ),
                "invoice_ts": invoice_ts,
                "price": (
                    rng.choice([1.25, 1.25, 0.99, 2.1])
                    if has_price
                    else rng.choice([None, nan])
                ),
                "customer_id": rng.choice([None, "", *"123456"]),
                "country": rng.choice(["Home"] * 9 + [None, "", "home"]),
                "received_ts": invoice_ts
                + timedelta(days=rng.choice([0] * 12 + [1, 45, 400])),
            }
            rows += [make_invoice_line(code, **values)] * rng.choice([1] * 15 + [2, 3])
            if rng.random() < 0.3 and not code.startswith("SEASON"):
                edge_case_values = {
                    "invoice": maybe_pick_edge_case(
                        [f"C{index}", f"c{index}"], values["invoice"]
                    ),
                    "description": maybe_pick_edge_case(
                        EDGE_CASE_TEXTS, values["description"]
                    ),
                    "quantity": maybe_pick_edge_case(
                        EDGE_CASE_QUANTITIES, values["quantity"]
                    ),
                    "price": (
                        maybe_pick_edge_case(EDGE_CASE_PRICES, values["price"])
                        if has_price
                        else None
                    ),
                    "received_ts": invoice_ts + timedelta(days=rng.choice([0, 30])),
                }
                rows.append(make_invoice_line(code, **values | edge_case_values))
    rows += [
        make_invoice_line("PROMO", 20, quantity=200, price=0.0),
        make_invoice_line("promo", 20, quantity=2, price=9.5),
    ]
    rng.shuffle(rows)
    return rows


def _generate_sheet_rows(rng: random.Random, lines: Sequence[tuple]) -> list[tuple]:
    def to_csv_record(row: tuple) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            [*row[:4], row[4].replace(microsecond=0), *row[5:8]]
        )
        return buffer.getvalue().removesuffix("\r\n")

    format_record = "1,A,{},{},{},{},7,{}".format
    noon = "2024-01-05 12:00:00"
    records = [
        *map(to_csv_record, lines[:600]),
        *(to_csv_record(row)[: rng.randrange(90)] for row in lines[:80]),
        *(
            None,
            "",
            " ",
            ",".join(LINE_COLUMNS),
            ",,,,,,,",
            "#" + format_record("MUG", 1, noon, 1, "X"),
        ),
        *(
            format_record(text, 1, noon, 1, "X")
            for text in ('""', '""""', '"a""b,"', 'a"b', '"a"b', " a ", "a\\", '"a\\"')
        ),
        *(
            format_record("MUG", quantity, noon, 1, "X")
            for quantity in ("+1", " 1", "1.0", "-0", "007", 2**31, -(2**31), "١")
        ),
        *(
            format_record("MUG", 1, ts, 1, "X")
            for ts in ("2023-02-29 10:00:00", "2024-1-5 1:00:00", "2024-01-05 24:00:00")
        ),
        *(
            format_record("MUG", 1, noon, price, "X")
            for price in ("", "nan", "1e3", "+1", "-2.50", "1d", '"1,5"')
        ),
        *(
            format_record("MUG", 1, noon, 1, country)
            for country in ("", "X,extra", '"open', " ")
        ),
    ]
    return [
        (row_number, rng.choice([1, 2]), record)
        for row_number, record in enumerate(records)
    ]


def _vectors(seed: int, codes: Sequence[str]) -> list[tuple]:
    rng = np.random.default_rng(seed)
    codes = [
        *codes,
        *(f"V{i}" for i in range(140)),
        " padded ",
        'a,"b"',
        "two\nlines",
        "1e5",
        "stock_code",
    ]
    matrix = rng.normal(size=(12, 384))[rng.integers(12, size=len(codes))] + rng.normal(
        size=(len(codes), 384)
    )
    vectors = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist()
    first = vectors[0]
    edge_cases = [
        None,
        [],
        first[:-1],
        [*first, 0.0],
        [0.0] * 384,
        *([value, *first[1:]] for value in (nan, inf, -inf, None)),
    ]
    for index, vector in zip(rng.permutation(len(codes)), edge_cases + [first] * 30):
        vectors[index] = vector
    return list(zip(codes, vectors, strict=True))


def _generate_catalog(rng: random.Random, codes: Sequence[str]) -> list[tuple]:
    levels = ([0, 0, 0, 1, 1, 2, None], [0] * 6 + [None], [0], [0] * 5 + [1])
    costs = [None, 0, -5, 50, 50, 100, 100, 120, 2**31 - 1]
    return [(code, *map(rng.choice, levels), rng.choice(costs)) for code in codes]


def _generate_forecast_log(rng: random.Random, codes: Sequence[str]) -> list[tuple]:
    rows = []
    for run_name in ("flat", "blend"):
        for cutoff in (LAST_DAY_INDEX - 40, LAST_DAY_INDEX - 25, LAST_DAY_INDEX - 20):
            for code in [*codes[::3], "HOT", "hot", "UNSOLD"]:
                for horizon in rng.sample(range(1, 31), rng.choice([30, 30, 29, 2])):
                    quantiles = sorted(
                        rng.choice([0.0, 0.0, 0.1, 0.7, 1.0, 2.0, 6.5])
                        for _ in range(5)
                    )
                    if rng.random() < 0.1:
                        quantiles[rng.randrange(5)] = rng.choice(
                            [None, nan, inf, -inf, -2.0, 99.0]
                        )
                    rows.append((run_name, code, day(cutoff), horizon, *quantiles))
    unique_rows = list({row[:4]: row for row in rows}.values())
    return unique_rows + unique_rows[::17] + [unique_rows[0]] * 500


def _generate_branch_cells(rng: random.Random) -> list[tuple]:
    edge_cases = [
        [None, "", " ", " B1 ", "b1"],
        [
            None,
            "2024-02-30",
            "2024-2-3",
            "03/10/2024",
            " 2024-02-29 ",
            "2024-02-03 10:00:00",
        ],
        [
            None,
            "12.5",
            "+3",
            "-4",
            " 7 ",
            "day 7",
            str(2**31),
            str(2**31 - 1),
            str(-(2**31)),
            "9000",
            "5\n",
        ],
        [
            None,
            "NaN",
            "inf",
            "1e2",
            "1E+39",
            "-3",
            "+.5",
            "5.",
            "2,45",
            "1f",
            "\t1",
            "-0.0",
            "1e-60",
        ],
        ["", "Infinity", "-1.2", ".", "0x10", "3.4e38"],
        [None, "yes", "01", " 1 "],
        [None, "Cat1_1", "cat1_0", " Cat1_0"],
    ]
    rows = []
    for branch in range(8):
        for index in range(branch, 30 if branch != 5 else 25):
            cells = [
                f"B{branch}",
                day(index).isoformat(),
                str(index),
                "2.0",
                "1.5",
                "1",
                "Cat1_0",
            ]
            if branch < 4:
                cells = [
                    rng.choice(edge_cases[i]) if rng.random() < 0.3 else cell
                    for i, cell in enumerate(cells)
                ]
            rows += [tuple(cells)] * (2 if branch == 4 and index == 9 else 1)
    return rows
