"""Helpers for building small test input tables. All data is synthetic."""

import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardlens import schema
from wardlens.sources import inputs

_REQUESTS_SCHEMA = to_arrow_schema(schema.REQUESTS_SCHEMA)
_HISTORY_COLUMNS = (
    "unique_key created_date closed_date agency complaint_type descriptor incident_zip bbl borough "
    "open_data_channel_type latitude longitude"
)

SCHEMAS = {
    inputs.REQUESTS: _REQUESTS_SCHEMA,
    inputs.HISTORY: pa.schema(
        [_REQUESTS_SCHEMA.field(name) for name in _HISTORY_COLUMNS.split()]
    ),
    inputs.UPDATES: to_arrow_schema(schema.UPDATES_SCHEMA),
    inputs.EXTRACTS: to_arrow_schema(schema.DOWNLOADS_SCHEMA),
    inputs.SITES: pa.schema(
        {
            "site_id": "int64",
            "latitude": "float64",
            "longitude": "float64",
            "radius_miles": "float64",
        }
    ),
    inputs.STUDIES: pa.schema(
        {
            "study_id": "int64",
            "kind": "string",
            "study_year": "int32",
            "area": "string",
            "radius_miles": "float64",
        }
    ),
}

ts = datetime.fromisoformat


def request(key: int = 1, **values: object) -> dict:
    """Build an open elevator request matching the default study, with optional field overrides."""
    return {
        "unique_key": key,
        "created_date": ts("2024-06-10 08:00"),
        "complaint_type": "Elevator",
        "borough": "MANHATTAN",
        "bbl": "1000010001",
        "latitude": 40.8,
        "longitude": -73.95,
        **values,
    }


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], table: str = inputs.REQUESTS
) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table]))


def append_parquet_file(data_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Atomically add a Parquet file to a table's directory, so running streams never see a partial file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), SCHEMAS[table]), table_dir / f".{file_name}"
    )
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to the data directory and return its path. Unspecified tables are written empty."""
    for table in SCHEMAS:
        append_parquet_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


_EDGE_CASE_POINTS = [
    (None, None),
    (40.8, None),
    (math.nan, -73.95),
    (40.8, math.inf),
    (0.0, 0.0),
    (-0.0004, 0.0003),
    (-73.95, 40.8),
    (40.8005, -73.9505),
    (40.8015, -73.9495),
    (40.8002, 286.0501),
    (139.1997, 106.0502),
    (10.0001, 179.9996),
    (10.0002, -179.9993),
    (89.9992, 12.0),
    (89.9993, -160.0),
]

_EDGE_CASE_TIMESTAMPS = [
    None,
    ts("2023-12-31 23:59:59.999999"),
    ts("2024-01-01 00:00"),
    ts("2024-01-01 09:42:31"),
    ts("2024-03-10 01:30"),
    ts("2024-03-10 02:30"),
    ts("2024-11-03 01:30"),
    ts("2024-12-31 09:42:31"),
    ts("2024-12-31 23:59:59.999999"),
    ts("2025-01-01 00:00"),
]

_COMPLAINT_TYPES = [
    *["Elevator"] * 8,
    *["Damp", "Wiring", "Pipework"] * 2,
    *[
        "ELEVATOR",
        "Elevator ",
        "Elevator Door",
        'Elevator "Pit", Flooded',
        "DAMP",
        "CAFÉ",
        "café",
        "N/A",
        "",
        None,
    ],
]
_BOROUGHS = [
    *["MANHATTAN"] * 5,
    "Manhattan",
    "MANHATTAN ",
    "NORVELD",
    "NORVELD",
    "norveld",
    "",
    None,
]
_NOTES = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "line\nbreak",
    "line\r\nbreak",
    "back\\slash\\",
    "等待",
    "x" * 30_000,
]
_TIME_OFFSETS = [
    timedelta(hours=hours)
    for hours in (-30, -1, 0, 0, 1, 12, 24, 48, 72, 72, 168, 720, 9000)
]
_ONE_MICROSECOND = timedelta(microseconds=1)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate tables with ties, duplicates, nulls, boundary values and skew (a third of rows on one lot and one key).

    Timestamps and coordinates are drawn from coarse grids so that equal values are common.
    """
    rng = random.Random(seed)

    def maybe_edge_case(edge_case: object, default: object) -> object:
        return edge_case if rng.random() < 0.12 else default

    def add_random_offset(timestamp: datetime | None) -> datetime | None:
        return timestamp and maybe_edge_case(
            None,
            timestamp
            + rng.choice(_TIME_OFFSETS)
            + maybe_edge_case(_ONE_MICROSECOND, timedelta()),
        )

    def generate_row(years: list[int]) -> dict:
        start = datetime(rng.choice(years), rng.choice([2, 10]), 20)
        created = maybe_edge_case(
            rng.choice(_EDGE_CASE_TIMESTAMPS),
            start + timedelta(hours=12 * rng.randrange(140)),
        )
        grid_point = (
            40.8 + rng.randrange(-9, 9) * 0.00113,
            -73.95 + rng.randrange(-9, 9) * 0.00171,
        )
        latitude, longitude = maybe_edge_case(rng.choice(_EDGE_CASE_POINTS), grid_point)
        return {
            "unique_key": rng.choice([7, rng.randrange(200), rng.randrange(400)]),
            "created_date": created,
            "closed_date": add_random_offset(created),
            "due_date": maybe_edge_case(ts("2025-04-01"), add_random_offset(created)),
            "created_at": add_random_offset(created),
            "updated_at": maybe_edge_case(
                None, ts("2025-03-09") + timedelta(minutes=10 * rng.randrange(60))
            ),
            "agency": rng.choice(["LSO", "LSO", "TSB", None]),
            "complaint_type": rng.choice(_COMPLAINT_TYPES),
            "descriptor": rng.choice(["Stuck", "Noisy", "", None]),
            "incident_zip": rng.choice(
                ["00501", "10001", "10001", "10001-1234", "20002", "N/A", "", None]
            ),
            "incident_address": rng.choice(
                ["1 HILL ROW", "1 Hill Row", "2 HILL ROW", None]
            ),
            "bbl": rng.choice(
                [
                    "1000010001",
                    f"2{rng.randrange(30):09d}",
                    maybe_edge_case(None, "1000010002"),
                ]
            ),
            "borough": rng.choice(_BOROUGHS),
            "status": rng.choice(
                ["Open", "OPEN", "Assigned", "Closed", "closed", "Closed ", None]
            ),
            "resolution_description": maybe_edge_case(rng.choice(_NOTES), "Fixed."),
            "latitude": latitude,
            "longitude": longitude,
        }

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    def generate_update(update_id: int) -> dict:
        version = generate_row([2024, 2025])
        received = (
            (version["updated_at"] or ts("2025-03-09"))
            + rng.choice(_TIME_OFFSETS[:-1])
            + maybe_edge_case(_ONE_MICROSECOND, timedelta())
        )
        return {"update_id": update_id, "received_at": received, **version}

    site_coords = [
        (40.8 + rng.uniform(-0.02, 0.02), -73.95 + rng.uniform(-0.03, 0.03))
        for _ in range(14)
    ]
    site_coords += [
        site_coords[0],
        (None, -73.9),
        (math.nan, -73.9),
        (42.3, -73.9),
        (-73.951, 40.8),
        (10.0, -179.999),
        (90.0, 0.0),
    ]
    radii = [0.3, 0.2, 0.5, 0.25, 0.3, None, 0.1]
    studies = [
        ("elevator", 2024, "MANHATTAN", 1.0),
        ("Elevator", 2024, "manhattan", 1.0),
        ("elevator", 2023, "NORVELD", 0.0001),
        ("Café", 2024, "MANHATTAN", 13000.0),
        ("elev%", 2024, "MANHATTAN", 1.0),
    ]
    return {
        inputs.REQUESTS: with_duplicates(
            [generate_row([2023, 2024, 2024, 2024]) for _ in range(500)]
        ),
        inputs.HISTORY: with_duplicates(
            [generate_row([2019, 2021, 2022, 2023]) for _ in range(900)]
        ),
        inputs.UPDATES: with_duplicates(
            [generate_update(update_id) for update_id in range(500)]
        ),
        inputs.SITES: [
            {
                "site_id": 50 - n,
                "latitude": lat,
                "longitude": lon,
                "radius_miles": radii[n % len(radii)],
            }
            for n, (lat, lon) in enumerate(site_coords)
        ],
        inputs.STUDIES: [
            dict(zip(SCHEMAS[inputs.STUDIES].names, (n, *study)))
            for n, study in enumerate(studies)
        ],
    }
