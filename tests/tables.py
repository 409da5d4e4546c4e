"""Source table builders for tests. All names, contact details and dirty data are synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.schemas import SCHEMAS
from reelmart.sources import FrameSource

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,2)": pa.decimal128(9, 2),
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named source schema. Omitted columns are null."""
    fields = re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", SCHEMAS[name])
    return pa.Table.from_pylist(
        rows, pa.schema([(field, _ARROW_TYPES[dtype]) for field, dtype in fields])
    )


def make_source_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame via Arrow so that scanning it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def write(tables: dict[str, list[dict]], folder: Path) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_landing_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Write the rows to a new Parquet file in a landing directory."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        folder / f"delivery-{len(list(folder.iterdir()))}.parquet",
    )


def rental(rental_id: int, rented_at: str | None = "2024-01-10", **overrides) -> dict:
    """Build a rental whose foreign keys match the `make_source` defaults unless overridden."""
    defaults = {"inventory_id": 1, "customer_id": 1, "staff_id": 1}
    return {
        "rental_id": rental_id,
        "rental_date": parse_timestamp(rented_at),
        **defaults,
        **overrides,
    }


def payment(
    payment_id: int, rental_id: int | None, amount="1.00", paid_at="2024-01-10"
) -> dict:
    return {
        "payment_id": payment_id,
        "rental_id": rental_id,
        "staff_id": 1,
        "amount": amount and Decimal(amount),
        "payment_date": parse_timestamp(paid_at),
    }


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def make_source(spark: SparkSession, **tables: list[dict]) -> FrameSource:
    """Build a source with single-row lookup tables, extended or overridden by `tables`."""
    tables = {
        "store": [{"store_id": 7, "city": "Testville"}],
        "staff": [{"staff_id": 1, "store_id": 7}],
        "film": [{"film_id": 5, "title": "A Test"}],
        "inventory": [{"inventory_id": 1, "film_id": 5, "store_id": 8}],
        "rental_customer": [{"customer_id": 1, "store_id": 9, "first_name": "Ann"}],
        **tables,
    }
    return FrameSource(
        spark,
        {name: make_source_df(spark, name, rows) for name, rows in tables.items()},
    )


# Edge cases: year boundaries, cutoff dates, DST transitions and point-of-sale clock resets.
_EDGE_CASE_TIMESTAMPS = [
    "1970-01-01 00:00:00",
    "1985-07-04 12:00:00",
    "2018-11-04 00:30:00",
    "2021-12-31 23:59:59.999999",
    "2023-01-01 00:00:00",
    "2024-01-01 00:00:00",
    "2024-02-01 00:00:00",
    "2024-02-29 08:00:00",
    "2024-03-10 02:30:00",
    "2024-07-01 00:00:00",
    "2024-12-30 10:00:00",
    "2025-02-01 00:00:00",
    "2026-12-31 12:00:00",
]
_NAMES = ["Ann", "ANN ", "", "Zoë", "Зоя", "O'Neil", "😀", "￮", "Bob", None]
_CATEGORIES = ["Sci-Fi", "sci-fi", "Sci-Fi ", "Drama", "😀", "￮", "", None]
_DATE_STRINGS = [
    *(
        "2024-02-29",
        " 2024-01-05  ",
        "2024-01-05T23:59:59",
        "2024-01-05 00:00:00",
        "0001-01-01",
    ),
    *(
        "1582-10-10",
        "9999-12-31",
        "2023-02-29",
        "0000-01-01",
        "2024-01-05 24:00:00",
        "2024-01",
    ),
    *(
        "2024-01-05\n",
        "\t2024-01-05",
        "2024-1-5",
        "２０２４-01-05",
        "2024-01-05T10:00",
        "",
        None,
    ),
]
_DOUBLES = [1.005, 2.675, -0.125, 0.1 + 0.2, 4.99, 0.0, 1e9, 999999999.995, 1e-9, None]
_DOUBLES += [float("nan"), float("inf"), float("-inf")]


def generate_edge_case_tables(seed: int = 0, size: int = 5000) -> dict[str, list[dict]]:
    """Generate tables that meet the source contract but have hot keys, ties, nulls and 64-bit IDs.

    Each foreign key and the rental date are skewed: one value covers about a third of the rows.
    """
    rng = random.Random(seed)

    def random_ids(count: int) -> list[int]:
        large_ids = {rng.randrange(-(2**62), 2**62) for _ in range(count // 10)}
        all_ids = sorted(
            large_ids | set(rng.sample(range(-5, 3 * count), count - len(large_ids)))
        )
        return rng.sample(all_ids, len(all_ids))

    def random_foreign_key(keys: list[int]) -> int | None:
        draw = rng.random()
        if draw < 0.06:
            return rng.choice([None, -77, -78])
        return keys[0] if draw < 0.39 else rng.choice(keys)

    def random_timestamp() -> datetime | None:
        draw = rng.random()
        if draw < 0.08:
            return parse_timestamp(
                rng.choice([*_EDGE_CASE_TIMESTAMPS, None, None, None])
            )
        if draw < 0.4:
            return parse_timestamp("2024-06-15 18:00:00")
        return datetime(2022, 11, 1) + timedelta(hours=rng.randrange(0, 20_000, 7))

    def add_random_offset(start: datetime | None) -> datetime | None:
        seconds = [
            -90_000.5,
            -0.5,
            0,
            0.5,
            60,
            120,
            120.000001,
            604_800,
            604_800.000001,
            9e6,
        ]
        if start is None or rng.random() < 0.1:
            return random_timestamp()
        return start + timedelta(
            seconds=rng.choice([*seconds, rng.uniform(0, 900_000)])
        )

    def random_amount() -> Decimal | None:
        text = rng.choice(["2.99", "2.99", "4.99", "0.00", "-2.99", "9999999.99", None])
        return text and Decimal(text)

    store_ids = random_ids(6)
    staff_ids = random_ids(20)
    film_ids = random_ids(60)
    inventory_ids = random_ids(200)
    customer_ids = random_ids(300)
    rental_ids = random_ids(size)

    def random_customer(customer_id: int) -> dict:
        email = f"user{rng.randrange(400)}@test.example"
        digits = f"555{rng.randrange(400):04d}"
        return {
            "customer_id": customer_id,
            "store_id": rng.choice([*store_ids[:2], None]),
            "first_name": rng.choice(_NAMES),
            "last_name": rng.choice(_NAMES),
            "email": rng.choice(
                [email, f" {email.upper()} ", "none", "É@x", "é@x", None]
            ),
            "phone": rng.choice(
                [digits, f"({digits[:3]}) {digits[3:]}", "123456", None]
            ),
            "active": rng.choice([True, True, False, None]),
            "create_date": random_timestamp(),
            "last_update": random_timestamp(),
        }

    rental_rows = []
    for rental_id in rental_ids:
        rented_at = random_timestamp()
        rental_rows.append(
            {
                "rental_id": rental_id,
                "rental_date": rented_at,
                "inventory_id": random_foreign_key(inventory_ids),
                "customer_id": random_foreign_key(customer_ids),
                "staff_id": random_foreign_key(staff_ids),
                "return_date": rng.choice(
                    [add_random_offset(rented_at), add_random_offset(rented_at), None]
                ),
            }
        )
    # The hot rental (a third of all payments) needs valid foreign keys to reach the fact tables.
    rental_rows[0].update(
        inventory_id=inventory_ids[0],
        customer_id=customer_ids[0],
        staff_id=staff_ids[0],
    )
    rental_date_by_id = {row["rental_id"]: row["rental_date"] for row in rental_rows}

    changes = [
        {
            **random_customer(random_foreign_key(customer_ids) or -79),
            "change_id": change_id,
        }
        for change_id in random_ids(size // 2)
    ]
    changes = [change for change in changes if change["last_update"]]
    export_rows = [
        {
            "rental_id": random_foreign_key(rental_ids[:200]),
            "customer_id": random_foreign_key(customer_ids[:3]),
            "film_id": random_foreign_key(film_ids[:2]),
            "rental_date": rng.choice(_DATE_STRINGS),
            "amount": rng.choice(_DOUBLES),
            "batch_no": rng.choice([1, 24, 25, 26]),
        }
        for _ in range(size // 4)
    ]
    return {
        "rental": rental_rows,
        "payment": [
            {
                "payment_id": payment_id,
                "rental_id": (rental_id := random_foreign_key(rental_ids)),
                "customer_id": random_foreign_key(customer_ids),
                "staff_id": random_foreign_key(staff_ids),
                "amount": random_amount(),
                "payment_date": add_random_offset(rental_date_by_id.get(rental_id)),
            }
            for payment_id in random_ids(size * 3 // 2)
        ],
        "inventory": [
            {
                "inventory_id": inventory_id,
                "film_id": (
                    film_ids[0]
                    if inventory_id == inventory_ids[0]
                    else random_foreign_key(film_ids)
                ),
                "store_id": random_foreign_key(store_ids),
            }
            for inventory_id in inventory_ids
        ],
        "film": [
            {
                "film_id": film_id,
                "title": rng.choice(_NAMES),
                "description": rng.choice(['"quoted"\n\ttext', None]),
                "category": rng.choice(_CATEGORIES),
                "rating": rng.choice(["G", "R", None]),
                "rental_duration": rng.choice([0, 3, 7, None]),
                "rental_rate": random_amount(),
            }
            for film_id in film_ids
        ],
        "rental_customer": [
            random_customer(customer_id) for customer_id in customer_ids
        ],
        "staff": [
            {
                "staff_id": staff_id,
                "store_id": (
                    store_ids[0]
                    if staff_id == staff_ids[0]
                    else random_foreign_key(store_ids)
                ),
            }
            for staff_id in staff_ids
        ],
        "store": [
            {
                "store_id": store_id,
                "address": rng.choice(["1 Test Row\nBack door", None]),
                "city": rng.choice(
                    ["Quillmarrow", "QUILLMARROW", "Quillmarrow ", None]
                ),
                "district": rng.choice(["North", "north", None]),
            }
            for store_id in store_ids
        ],
        "customer_update": changes + changes[::9],
        "rental_export": export_rows + export_rows[::5],
        "local_holiday": [
            {
                "holiday_date": rng.choice(
                    [date(2024, 6, 15), date(2024, 2, 29), None]
                ),
                "district": rng.choice(["North", "north", "South", None]),
                "holiday_name": rng.choice(_NAMES),
            }
            for _ in range(40)
        ],
        "customer_snapshot": [
            random_customer(key) for key in {*customer_ids[:250], *random_ids(30)}
        ],
    }
