"""Generate a small synthetic test dataset of boundary values and edge cases.

Values are sampled from short lists, so ties, duplicates and near-duplicates are common. The
malformed timestamps, URLs and lookup CSV lines are also synthetic.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.schema import CHARGES, DROPOFF, PERIOD, PICKUP, POSITION
from tests.rows import (
    RAW_ARROW_SCHEMA,
    REVISION_ARROW_SCHEMA,
    ZONE_ARROW_SCHEMA,
    parse_timestamp,
    with_column_types,
    make_arrow_table,
    trip,
)

MONTHS = ("2023-10", "2023-12", "2024-02", "2024-03")
BASE_TIMESTAMPS = (
    parse_timestamp("2023-10-31 23:55"),
    parse_timestamp("2023-11-05 01:30"),
    parse_timestamp("2023-12-31 23:59:30"),
    parse_timestamp("2024-02-29 23:00"),
    parse_timestamp("2024-03-10 01:59:30"),
    parse_timestamp("2024-03-10 02:30"),
    parse_timestamp("1969-12-31 23:59:30"),
    parse_timestamp("2041-06-15 12:00"),
)
OFFSET_SECONDS = (
    0,
    0,
    0.000001,
    15,
    29.5,
    30,
    30.000001,
    60,
    300,
    300.000001,
    900,
    900.5,
    1800,
    3600,
)
DURATIONS = (
    -5,
    0,
    0.5,
    1,
    30,
    30,
    45,
    300,
    300,
    330,
    3600,
    86_400,
    86_400.000001,
    3_000_000,
)
AMOUNTS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.004,
    0.005,
    1.005,
    0.125,
    -0.125,
    1e9,
    2e9,
)
TEXTS = (
    "North",
    "north",
    " North",
    'Süd, "alt"',
    "NA",
    "N/A",
    "Na",
    "",
    None,
    "two\nlines",
)
LOOKUP_LINES = (
    '"LocationID","Borough","Zone","service_zone"',
    '1,"North","A, b","Core"',
    '"2",North, padded ,NA',
    '002,"N/A","",',
    '3,"""quoted""","back\\","Süd"',
    '4,"""","""""",Na',
    "",
    "   ",
    '"LocationID","Borough","Zone","service_zone"',
    '5,"unclosed,b,c',
    '6,a"b,c,d',
    '7,"a"b,c,d',
    "8,a,b",
    "9,a,b,c,",
    "-1,a,b,c",
    " 10,a,b,c",
    "١١,a,b,c",
    "999999999999999999,a,b,c",
    "1000000000000000000,a,b,c",
    '12,"' + 'long"" ' * 20_000 + '",b,c',
)


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write all seven tables into ``folder`` and return its path."""
    rng = random.Random(seed)
    trip_pool = [_generate_trip(rng) for _ in range(250)]
    trip_pool += [
        _generate_trip_variant(rng, rng.choice(trip_pool)) for _ in range(250)
    ]
    reissues = [("2023-12", 2), ("2024-03", 3), ("2024-03", 2), ("2024-04", 2)]
    tables = {
        "trips": pa.Table.from_pylist(
            [
                row
                for month in MONTHS
                for row in _generate_month_records(rng, trip_pool, month, 300)
            ],
            RAW_ARROW_SCHEMA,
        ),
        "reissued_trips": pa.Table.from_pylist(
            [
                {**row, "issue_no": issue_no}
                for month, issue_no in reissues
                for row in _generate_month_records(rng, trip_pool, month, 150)
            ],
            RAW_ARROW_SCHEMA.append(pa.field("issue_no", pa.int32())),
        ),
        "drifted_trips": _generate_schema_drift_table(rng, trip_pool),
        "zones": make_arrow_table(
            [_generate_zone(rng, zone_id) for zone_id in (1, 2, 3, 4, 2**40)],
            ZONE_ARROW_SCHEMA,
        ),
        "zone_revisions": _generate_revisions(rng),
        "zone_csv_lines": pa.table(
            {
                "line_no": range(len(LOOKUP_LINES), 0, -1),
                "line_text": LOOKUP_LINES[::-1],
            }
        ),
        "source_checks": _generate_checks(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _sample_with_edge_cases(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _generate_timestamp(rng):
    return rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _generate_trip(rng):
    pickup = _generate_timestamp(rng)
    dropoff = pickup + timedelta(seconds=rng.choice(DURATIONS))
    edge_case_zone_ids = (None, 3, 999, -1, 2**40, 2**63 - 1)
    return trip(
        pickup=_sample_with_edge_cases(rng, pickup, pickup, None),
        dropoff=_sample_with_edge_cases(rng, dropoff, dropoff, None),
        VendorID=_sample_with_edge_cases(rng, 1, 2, None, 2**53, 2**53 + 1),
        passenger_count=_sample_with_edge_cases(rng, 1, None, 0, 4),
        trip_distance=_sample_with_edge_cases(
            rng, 2.0, *AMOUNTS, 0.0, 1.0, 5.0, 19.99, 20.0
        ),
        RatecodeID=_sample_with_edge_cases(rng, 1, None, 0, 2, 3, 6, 99, -(2**63)),
        store_and_fwd_flag=_sample_with_edge_cases(
            rng, "N", None, "", "n", "N ", "é", "é"
        ),
        PULocationID=_sample_with_edge_cases(
            rng, rng.choice((1, 1, 2)), *edge_case_zone_ids
        ),
        DOLocationID=_sample_with_edge_cases(
            rng, rng.choice((1, 2, 2)), *edge_case_zone_ids
        ),
        payment_type=_sample_with_edge_cases(rng, 1, None, 0, 2, 3, 4, 5, 6, 7),
        total_amount=_sample_with_edge_cases(
            rng, rng.choice((10.0, 10.0, -10.0)), *AMOUNTS
        ),
        **{charge: _sample_with_edge_cases(rng, 1.25, *AMOUNTS) for charge in CHARGES},
    )


def _generate_trip_variant(rng, row):
    """Return a duplicate or near-duplicate of a trip."""
    column = rng.choice(list(row))
    value = row[column]
    if isinstance(value, float):
        return {**row, column: None if math.isnan(value) else -value}
    return {**row, column: _generate_trip(rng)[column]}


def _generate_month_records(rng, trip_pool, period, size):
    bounds = (size, 2**17, 2**41, 2**63)
    positions = {rng.randrange(-bound, bound) for bound in rng.choices(bounds, k=size)}
    return [
        {PERIOD: period, POSITION: position, **rng.choice(trip_pool)}
        for position in positions
    ]


def _generate_schema_drift_table(rng, trip_pool):
    invalid_timestamps = (
        "2023-02-29 10:00:00",
        "2023-07-01 24:00:00",
        "2023-07-01",
        "\t",
        "junk",
    )
    invalid_timestamps += (
        "2023-07-01 10:00:00Z",
        "2023-07-01 10:00:00\n",
        "2023-07-01 10:00:00.1234567",
    )
    invalid_numbers = (1.5, 2.0**63, math.inf, -1e300)
    integer_columns = ("passenger_count", "RatecodeID", "payment_type")
    rows = []
    for month, timestamps, numbers in (
        ("2023-05", (), ()),
        ("2023-06", invalid_timestamps, ()),
        ("2023-07", (), ()),
        ("2023-08", invalid_timestamps, invalid_numbers),
        ("2023-13", (), invalid_numbers),
    ):
        for row in _generate_month_records(rng, trip_pool[:40], month, 120):
            for column in (PICKUP, DROPOFF):
                text = row[column] and row[column].isoformat(rng.choice(" T"))
                row[column] = _sample_with_edge_cases(
                    rng, text, "", "  ", text and f" {text} ", *timestamps
                )
            for column in integer_columns:
                number = math.nan if row[column] is None else float(row[column])
                row[column] = _sample_with_edge_cases(
                    rng, number, None, 2.0**62, *numbers
                )
            note = _sample_with_edge_cases(rng, None, "", "reset\nby hand")
            rows.append({**row, "airport_fee": row["Airport_fee"], "meter_note": note})
    type_overrides = {
        PICKUP: pa.string(),
        DROPOFF: pa.string(),
        **dict.fromkeys(integer_columns, pa.float64()),
    }
    fields = [
        field
        for field in with_column_types(RAW_ARROW_SCHEMA, **type_overrides)
        if field.name != "Airport_fee"
    ]
    schema = pa.schema(
        [*fields, ("airport_fee", pa.float64()), ("meter_note", pa.string())]
    )
    return pa.Table.from_pylist(rows, schema)


def _generate_zone(rng, zone_id):
    service_zone = (
        "Airfield" if zone_id in (2, 3) else rng.choice(("Core", "airfield", "N/A"))
    )
    return zone_id, rng.choice(TEXTS), rng.choice(TEXTS), service_zone


def _generate_revisions(rng):
    rows = [
        (
            revision_no,
            _sample_with_edge_cases(rng, rng.choice((1, 2)), None, 3, 999, 77),
            _sample_with_edge_cases(rng, "North", *TEXTS),
            _sample_with_edge_cases(rng, "Market", *TEXTS),
            "Core",
            _sample_with_edge_cases(
                rng, _generate_timestamp(rng), None, BASE_TIMESTAMPS[0]
            ),
        )
        for revision_no in range(80)
    ]
    rows.append((80, 4, None, "NA", "", BASE_TIMESTAMPS[0]))
    return make_arrow_table(rng.choices(rows, k=10) + rows[::-1], REVISION_ARROW_SCHEMA)


def _generate_checks(rng):
    months = (
        "2023-04",
        "2023-10",
        "2023-12",
        "2024-03",
        "2031-01",
        "2023-13",
        "2024-1",
    )
    rows = []
    for _ in range(150):
        url = (
            f"https://trips.example/files/yellow_tripdata_{rng.choice(months)}.parquet"
        )
        url = _sample_with_edge_cases(
            rng, url, f"{url}\n", f" {url}", url.upper(), url.replace(".", "x")
        )
        rows.append(
            (url, rng.choice(BASE_TIMESTAMPS), rng.choice((200, 404, 503, None)))
        )
    fields = [
        ("url", pa.string()),
        ("checked_at", pa.timestamp("us")),
        ("status_code", pa.int32()),
    ]
    return make_arrow_table(rows, pa.schema(fields))
