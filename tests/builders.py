"""Builders for small test inputs. All values are synthetic, and some are deliberately corrupt."""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripstrata.functions.months import file_name
from tripstrata.layout import (
    AMOUNT_COLUMNS,
    CONTEXTS,
    FLAG_COLUMNS,
    RECORD_SCHEMA,
    REISSUE_SCHEMA,
    ROW_KEY,
    RUN_KEY,
    TRIP_SCHEMA,
    build_schema,
)
from tripstrata.sources.dataset import STORED_TABLES

NOON = datetime(2025, 1, 15, 12)


def seconds_after_noon(seconds: float) -> datetime:
    """Return `NOON` offset by the given number of seconds."""
    return NOON + timedelta(seconds=seconds)


def trip(**changes) -> dict:
    """Build a default trip row, overriding or adding the columns in `changes`."""
    defaults = {
        "hvfhs_license_num": "HV1",
        "dispatching_base_num": "B1",
        "originating_base_num": "B1",
        "request_datetime": seconds_after_noon(-300),
        "on_scene_datetime": seconds_after_noon(-60),
        "pickup_datetime": NOON,
        "dropoff_datetime": seconds_after_noon(900),
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_miles": 3.0,
        "trip_time": 900,
    }
    amounts = dict.fromkeys(AMOUNT_COLUMNS, 1.0)
    flags = dict.fromkeys(FLAG_COLUMNS, "N")
    return defaults | amounts | flags | changes


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_trip_records(trips: list[dict], first_id: int = 0) -> list[dict]:
    """Add a sequential `record_id` and a January `source_month` to each trip, unless already set."""
    return [
        {"record_id": record_id, "source_month": "2025-01"} | row
        for record_id, row in enumerate(trips, start=first_id)
    ]


def records(
    spark: SparkSession, trips: list[dict], schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    return make_dataframe(spark, make_trip_records(trips), schema)


def write_parquet_file(path: Path, table: pa.Table, **options) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path, **options)
    return str(path)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_parquet_mtimes(root_dir: Path | str) -> dict[str, int]:
    """Map each Parquet file under `root_dir` to its mtime, to detect which files a job modified."""
    files = [path for path in Path(root_dir).rglob("*.parquet") if path.is_file()]
    return {str(path.relative_to(root_dir)): path.stat().st_mtime_ns for path in files}


def write_dataset(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table as a directory of three Parquet files with multiple row groups."""
    for name, table in tables.items():
        rows_per_file = table.num_rows // 3 + 1
        for part in range(3):
            path = data_dir / f"{name}.parquet" / f"part {part}.parquet"
            write_parquet_file(
                path,
                table.slice(part * rows_per_file, rows_per_file),
                row_group_size=100,
            )
    return str(data_dir)


MONTHS = ["2024-11", "2025-01", "2025-02", "2025-03", "2025-04", "2025-06", "2025-07"]
MALFORMED_MONTHS = ["", "2025-3", " 2025-01", "2025-13", "2025-02x", "a/b=c%20+d"]
# Covers both DST transitions, a year boundary, the epoch, the forecast week and the far future.
EDGE_CASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 1, 59, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 59, 45),
    datetime(2024, 9, 26, 6),
    datetime(2025, 7, 24, 23, 59, 50),
    datetime(1969, 12, 31, 23, 59, 40),
    datetime(2205, 6, 1),
]
TIME_OFFSETS_SECONDS = [
    0,
    0,
    0,
    0.000001,
    -1.8,
    1.2,
    30,
    30.000001,
    61,
    900,
    6 * 3600,
    3 * 86400,
    -500,
]
EDGE_CASE_BASE_CODES = [
    "B1",
    "B1",
    "B1",
    "b1",
    " B1 ",
    "B2",
    "B3",
    "",
    " ",
    "~",
    "a|b",
    "Ü1",
    "～",
    "😀",
    None,
]
EDGE_CASE_FLAGS = ["Y", "N", "y", " Y ", "\tY", "", None]
EDGE_CASE_NUMBERS = [
    0.0,
    -0.0,
    0.25,
    1.0,
    2.5,
    4.0,
    19.75,
    80.0,
    150.5,
    -3.5,
    1e9,
    nan,
    inf,
    -inf,
    None,
]


def make_edge_case_trips(rng: random.Random, count: int) -> list[dict]:
    """Generate trips from a small pool of edge-case values, including exact and near duplicates."""

    def jitter_or_null(timestamp: datetime) -> datetime | None:
        return (
            None
            if rng.random() < 0.08
            else timestamp + timedelta(seconds=rng.choice(TIME_OFFSETS_SECONDS))
        )

    trips = []
    while len(trips) < count:
        if trips and rng.random() < 0.25:
            overrides = rng.choice([{}, {}, {"tips": rng.choice(EDGE_CASE_NUMBERS)}])
            trips.append(rng.choice(trips) | overrides)
            continue
        timestamp = rng.choice(EDGE_CASE_TIMESTAMPS)
        trips.append(
            {
                "hvfhs_license_num": rng.choice(
                    ["HV1"] * 6 + ["HV2", "hv1", "HV1 ", "", None]
                ),
                "dispatching_base_num": rng.choice(EDGE_CASE_BASE_CODES),
                "originating_base_num": rng.choice(
                    [None] * 60 + ["B1", "B9", "note " * 500]
                ),
                **{
                    name: jitter_or_null(timestamp)
                    for name in TRIP_SCHEMA.names
                    if name.endswith("_datetime")
                },
                "pulocationid": rng.choice([1, 1, 1, 2, 3, 4, -7, 2**40, None]),
                "dolocationid": rng.choice([1, 1, 1, 2, 3, 4, 5, 0, 999, None]),
                "trip_time": rng.choice(
                    [0, -5, 15, 60, 61, 900, 961, 4000, 14400, 2**40, None]
                ),
                **{
                    name: rng.choice(EDGE_CASE_NUMBERS)
                    for name in ("trip_miles", *AMOUNT_COLUMNS)
                },
                **{name: rng.choice(EDGE_CASE_FLAGS) for name in FLAG_COLUMNS},
            }
        )
    return trips


def make_edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Build a full edge-case dataset that guarantees only unique ids and non-null keys."""
    rng = random.Random(seed)

    def to_records(trips: list[dict], months: list[str]) -> list[dict]:
        ids = [
            -(2**63),
            2**63 - 1,
            *rng.sample(range(-200_000, 200_000), len(trips) // 2),
        ]
        ids += [rng.getrandbits(62) for _ in range(len(trips) - len(ids))]
        return [
            row | {"record_id": record_id, "source_month": rng.choice(months)}
            for row, record_id in zip(trips, ids)
        ]

    trips = to_records(make_edge_case_trips(rng, 1200), MONTHS * 3 + MALFORMED_MONTHS)
    february_trips = [row for row in trips if row["source_month"] == "2025-02"]
    reissued_trips = february_trips * 2 + make_edge_case_trips(rng, 60)
    reissued_records = [
        row | {"issued_at": rng.choice(EDGE_CASE_TIMESTAMPS[:3])}
        for row in to_records(
            reissued_trips, ["2025-02"] * 9 + ["2030-01", "", MALFORMED_MONTHS[-1]]
        )
    ]
    legacy_records = to_records(make_edge_case_trips(rng, 80), ["2024-08", "2025-01"])
    legacy_table = (
        make_arrow_table(legacy_records, RECORD_SCHEMA)
        .drop_columns(["trip_time", "airport_fee", "cbd_congestion_fee"])
        .append_column("airport_fee", pa.array([2, None] * 40, pa.int32()))
        .append_column("trip_time", pa.array([2**31 - 1, None] * 40, pa.int32()))
        .append_column("dispatch_note", pa.array(["late", None] * 40))
    )

    runs = [("2025-09", "20260301"), ("2025-09", "20260302"), ("2025-09", "20260309")]
    runs += [("2025-10", "20260301"), ("2025-10 ", "20260301"), ("", "20260303")]
    stored_tables = {}
    for table_index, (context, table_name) in enumerate(STORED_TABLES.items()):
        rows = []
        for month, processed_date in (
            runs[:table_index] + runs[table_index + (table_index == 3) :]
        ):
            candidate_ids = [*range(-2, 200), 2**45, 2**45 + 1]
            ids = [i for i in candidate_ids if 60 < i < 140 or rng.random() < 0.9]
            keys = [
                {"trip_id": i, "source_month": month, "processed_date": processed_date}
                for i in ids
            ]
            keys += rng.sample(keys, 8)
            rows += [
                row | key
                for row, key in zip(make_edge_case_trips(rng, len(keys)), keys)
            ]
        stored_tables[table_name] = make_arrow_table(
            rows + rng.sample(rows, 60), build_schema(*ROW_KEY, *CONTEXTS[context])
        )
    loaded_runs = [
        runs[0],
        runs[1],
        runs[1],
        runs[3],
        runs[4],
        runs[5],
        ("2025-01", "20260101"),
    ]
    ledger_rows = [dict(zip(RUN_KEY, run), finished_at=NOON) for run in loaded_runs]

    file_names = [
        *map(file_name, ["2025-01", "2025-02", "2025-03", "2025-04", "2025-6"]),
        "notes.txt",
    ]
    return stored_tables | {
        "trips": make_arrow_table(trips, RECORD_SCHEMA),
        "month_trips": make_arrow_table(make_edge_case_trips(rng, 800), TRIP_SCHEMA),
        "legacy_trips": legacy_table,
        "restaged_trips": make_arrow_table(
            to_records(
                make_edge_case_trips(rng, 600),
                ["2025-09", "2025-10", "2025-10", "", "2031-01"],
            ),
            RECORD_SCHEMA,
        ),
        "reissued_trips": make_arrow_table(reissued_records, REISSUE_SCHEMA),
        "loaded_months": make_arrow_table(
            ledger_rows, build_schema(*RUN_KEY, "finished_at")
        ),
        "staging_files": pa.table(
            {
                "file_name": file_names,
                "size_bytes": [5, 5, 5, 5, 5, 0],
                "expected_bytes": [9, 9, None, 0, 5, None],
                "modified_at": [NOON] * 6,
            }
        ),
        "zones": pa.table(
            {
                "location_id": [1, 2, 3, 4, 5, 6],
                "borough": ["North", "north", None, "", "Île", "North"],
                "zone_name": ["Quay", "Quay", None, "Hill", "Pré", "Unused"],
                "service_zone": ["core", "outer", None, "airport", "outer", "core"],
            }
        ),
    }
