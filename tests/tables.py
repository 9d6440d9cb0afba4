"""Small source tables for tests. All rows are synthetic, including the deliberately malformed ones."""

import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewrec import schemas

HUGE_ID = 2**62 + 1
TITLES = [
    None,
    "",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    'mixed \\" end',
    "two\nlines",
    "windows\r\nlines",
    "old\rlines",
    "#hash",
    "None",
    "\ttab",
    "드라마",
    "\u1103\u1173",
    "🎬",
]
GENRES = [
    None,
    "",
    "드라마",
    " 드라마 ,코미디,",
    "SF,sf,SF",
    ",,",
    "여행,\t토크",
    "코미디, 여행",
]
EDGE_TIMES = [
    None,
    datetime(2022, 1, 1),
    datetime(2022, 10, 8, 23, 59, 59),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 10, 7, 23, 59, 59, 999_999),
    datetime(2023, 10, 8),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 12),
]
MALFORMED_FIELDS = [
    "",
    "None",
    "none",
    " 1",
    "-1",
    "1.",
    "1.0",
    "1.5",
    "1e3",
    "NaN",
    "１",
    "1\n",
    "9" * 10,
    "9" * 19,
]
MALFORMED_TIMES = [
    "2023-02-29 10:00:00",
    "2023-10-01 24:00:00",
    "2023-10-01 10:00:60",
    "2023-10-1 10:00:00",
    "2023-10-01T10:00:00",
    "0000-00-00 00:00:00",
    "2023-03-12 02:30:00",
]


def _arrow_table(schema: StructType, rows: Sequence[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_dataframe(
    spark: SparkSession, schema: str | StructType, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from the given schema and rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all source tables as Parquet. Tables missing from `rows_by_table` are written empty."""
    for table in schemas.TABLES:
        pq.write_table(
            _arrow_table(table.schema, rows_by_table.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def watch_row(
    subscriber_id,
    program_id,
    timestamp,
    watch_seconds=600.0,
    running_time=1200.0,
    flag=0,
    title="title",
) -> tuple:
    """Build a watch log row."""
    timestamp = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return (
        subscriber_id,
        program_id,
        title,
        None,
        timestamp,
        watch_seconds,
        running_time,
        1,
        10,
        flag,
    )


def click_row(subscriber_id, program_id, timestamp, flag=0, title="title") -> tuple:
    """Build a click log row."""
    timestamp = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return (subscriber_id, program_id, title, None, timestamp, 10, flag)


def _generate_csv_lines(rng: random.Random, watches: list[tuple]) -> list[tuple]:
    lines = ["", ",".join(schemas.WATCHES.columns), "," * 9, "1,2,cut off"]
    for row in rng.choices(watches[:150], k=400):
        fields = [str(value) for value in row]
        fields[5] = str(float(rng.randrange(2000)))
        if rng.random() < 0.5:
            field_index = rng.randrange(len(fields))
            fields[field_index] = rng.choice(
                MALFORMED_TIMES if field_index == 4 else MALFORMED_FIELDS
            )
        lines.append(",".join(fields))
    return [
        (line_id, f"day{line_id % 3}.csv", line) for line_id, line in enumerate(lines)
    ]


def _generate_factors(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Generate random biases and factor vectors, including zeros and duplicates to produce tied scores."""
    shared_factors = [(0.0, [0.0] * 30), (0.25, [rng.gauss(0, 0.3) for _ in range(30)])]
    unique_factors = [
        (rng.gauss(0, 0.5), [rng.gauss(0, 0.3) for _ in range(30)]) for _ in ids
    ]
    return [
        (key, *(rng.choice(shared_factors) if rng.random() < 0.3 else factors))
        for key, factors in zip(ids, unique_factors)
    ]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, extreme IDs, non-finite numbers, and timestamps at week and DST boundaries.

    Subscriber 7 is a skewed key that covers nearly every program and a third of the rows. Subscribers with IDs
    of 100 and above form a separate chain in the subscriber-program graph.
    """
    rng = random.Random(0)
    subscriber_ids = [None, -3, HUGE_ID, *range(25), *[7] * 13]
    program_ids = [None, -2, HUGE_ID, *range(18), *[5] * 9]
    flags = [0] * 12 + [1, 2, None]

    def sample_timestamp() -> datetime | None:
        day = rng.choice([0, 7, 14, *range(62, 86)])
        hour = rng.choice([0, 1, 23])
        regular_timestamp = datetime(2023, 7, 30) + timedelta(days=day, hours=hour)
        return rng.choice(EDGE_TIMES) if rng.random() < 0.2 else regular_timestamp

    def sample_event() -> tuple:
        return rng.choice(subscriber_ids), rng.choice(program_ids), sample_timestamp()

    watch_durations = [
        None,
        math.nan,
        math.inf,
        -5.0,
        0.0,
        1e308,
        *map(float, range(7, 2000, 97)),
    ]
    running_times = [None, math.nan, math.inf, 0.0, *[1200.0, 1500.0] * 8]
    watches = []
    for _ in range(500):
        watch_seconds = rng.choice(watch_durations)
        running_time = 1e-9 if watch_seconds == 1e308 else rng.choice(running_times)
        watches.append(
            watch_row(
                *sample_event(),
                watch_seconds,
                running_time,
                rng.choice(flags),
                rng.choice(TITLES),
            )
        )
    watches += [
        watch_row(7, program_id, "2023-09-01") for program_id in program_ids[1:]
    ]
    watches += [
        watch_row(100 + i, 40 - i - offset, "2023-09-02")
        for i in range(6)
        for offset in (0, 1)
    ]
    clicks = [
        click_row(*sample_event(), rng.choice(flags), rng.choice(TITLES))
        for _ in range(400)
    ]
    clicks += [click_row(30, 25, "2023-09-03"), click_row(31, 26, None)]
    catalog = [
        (
            program_id,
            rng.choice(TITLES),
            "film",
            rng.choice(GENRES),
            "2021",
            None,
            rng.choice(flags),
        )
        for program_id in [*program_ids, *range(14, 30)]
    ]
    return {
        "vods_sumut": watches + watches[:40],
        "contlog": clicks + clicks[:40],
        "vodinfo": catalog + catalog[:5],
        "userinfo": [
            (subscriber_id,)
            for subscriber_id in [None, None, -3, HUGE_ID, 7, 7, 100, *range(2, 35)]
        ],
        "watch_lines": _generate_csv_lines(rng, watches),
        "genre_patches": [
            (patch_id, rng.randrange(40), rng.choice(GENRES)) for patch_id in range(25)
        ],
        "user_factors": _generate_factors(rng, [HUGE_ID, 500, *range(1, 20)]),
        "program_factors": _generate_factors(rng, [HUGE_ID, -2, *range(15)]),
    }
