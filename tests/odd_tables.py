"""Small synthetic test tables that cover edge cases.

Coordinates lie on a coarse grid, so that many distances tie. Most tables are skewed, with one key
or one position accounting for a third of the rows.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
TEXT = pa.string()
DAY = pa.date32()
TIME = pa.timestamp("us")
DOUBLE = pa.float64()
VECTOR = pa.list_(pa.float64())
LINE_FIELDS = {"line_id": LONG, "file_name": TEXT, "landed_on": DAY, "line": TEXT}
SCHEMAS = {
    "doc_lines": {
        "doc_id": LONG,
        "file_name": TEXT,
        "landed_on": DAY,
        "feed": TEXT,
        "written_at": TIME,
        "line": TEXT,
    },
    "documents": {"doc_id": LONG, "text": TEXT},
    "class_lines": LINE_FIELDS,
    "point_lines": LINE_FIELDS,
    "label_changes": {
        "change_id": LONG,
        "item_id": LONG,
        "label": TEXT,
        "changed_at": TIME,
        "received_at": TIME,
    },
    "events": {"event_id": LONG, "event_type": TEXT},
    "pickups": {
        "pickup_id": LONG,
        "depot_id": LONG,
        "service": TEXT,
        "picked_at": TIME,
        "received_at": TIME,
        "lat": DOUBLE,
        "lon": DOUBLE,
    },
    "depots": {"depot_id": LONG, "lat": DOUBLE, "lon": DOUBLE},
    "site_plans": {"site_id": LONG, "plan_name": TEXT, "lat": DOUBLE, "lon": DOUBLE},
    "feature_vectors": {"vec_id": LONG, "label": TEXT, "added_on": DAY, "vec": VECTOR},
    "probe_vectors": {"probe_id": LONG, "vec": VECTOR},
    "shortlists": {"list_id": LONG, "vec_id": LONG},
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32())},
}

START_TIME = datetime(2025, 2, 3)

# In UTF-16 order the emoji comes before the full-width letter; in code point order, after it.
NAMES = ["a", "A", "a,", "", "null"]
NAMES += ["\u00e9", "e\u0301", "\U0001f600", "\uff21", "x\ty", "\u00a0"]
EDGE_CASE_DOCUMENTS = [
    None,
    "",
    " ",
    "   ",
    " a",
    "a  b  ",
    "\uff21 \U0001f600",
    "w" * 3000,
    '"q" \\',
]
EDGE_CASE_CLASS_LINES = [
    *[
        None,
        "",
        "  ",
        "id class",
        " 7 a",
        "7\ta",
        "7",
        "7 ",
        "7  a",
        "+07 Deep Sea",
        "-7 a",
    ],
    *[
        "7.0 a",
        "1e3 a",
        "\u0667 a",
        "+ a",
        "9223372036854775808 a",
        "-9223372036854775808 a",
    ],
    *[
        "900 \uff21",
        "900 \U0001f600",
        "0" * 30 + "5 partitionSize",
        "5 maxPartitionSize",
    ],
]
EDGE_CASE_POINT_LINES = [
    *[
        None,
        "",
        " ",
        ",,,",
        " ,",
        ", ",
        "x,y,z,w",
        "1;2;3;4",
        "1,,3,4",
        "1,2,3",
        "1,2,3,4,5",
    ],
    *["1,2,3,4,,", "1,2,3,4, ", " +1. , .5 ,-3e0,4E+0", "NaN,1,2,3", "-Infinity,1,2,3"],
    *[
        "1e999,1,2,3",
        "1e-999,1,2,3",
        "1d,2,3,4",
        "0x1p3,2,3,4",
        "1 2,3,4,5",
        "\t1,2,3,4",
    ],
    *["1e,2,3,4", ".,2,3,4", "--1,2,3,4", "x,1"],
]
INVALID_COORDINATES = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 0.0),
    (0.0, math.inf),
    (-math.inf, 0.0),
]


def write_tables(base_dir: Path, n_files: int = 1, **rows_by_table: list[tuple]) -> str:
    """Write every table as a directory of Parquet files; omitted tables are written empty."""
    for table_name in SCHEMAS:
        rows = rows_by_table.get(table_name, [])
        for part in range(n_files):
            add_file(base_dir, table_name, rows[part::n_files])
    return str(base_dir)


def add_file(base_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(base_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(SCHEMAS[table_name], row, strict=True)) for row in rows]
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name])), path)


def make_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate a few hundred rows per table, with nulls, duplicates, ties and invalid values."""
    rng = random.Random(seed)

    def random_ids(count: int) -> list[int]:
        return rng.sample(range(-count, 3 * count), count)

    def skewed_choice(values: list):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def random_time() -> datetime:
        return START_TIME + timedelta(minutes=10 * rng.randrange(144 * 12))

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def random_vector(dimension: int, shift: int = 0) -> list[float]:
        if rng.random() < 1 / 3:
            return [3.0] * dimension
        return [
            float(rng.randint(-1, 1) + (axis % 5 == shift)) for axis in range(dimension)
        ]

    def invalid_vectors(dimension: int) -> list:
        prefix = [0.0] * (dimension - 1)
        suffixes = [[], [0.0, 0.0], [None], [math.nan], [-math.inf]]
        return [None, [], *(prefix + suffix for suffix in suffixes)]

    def random_position() -> tuple[float, float]:
        if rng.random() < 1 / 3:
            return 2.0, -2.0
        step = rng.choice([1 / 4, 1 / 256])
        return rng.randint(-8, 8) * step, rng.randint(-8, 8) * step

    def random_sentence() -> str:
        rare_words = [f"w{rng.randrange(80)}" for _ in range(3)]
        return " ".join(
            skewed_choice(NAMES + rare_words) for _ in range(rng.randint(1, 12))
        )

    def to_line_rows(texts: list) -> list[tuple]:
        return [
            (i, f"f{i % 3}.txt", random_time().date(), t)
            for i, t in zip(random_ids(len(texts)), texts)
        ]

    feeds = ["news", None, "", "News", "\uff21", "\U0001f600"]
    docs = [
        (*line[:3], skewed_choice(feeds), maybe_null(random_time()), line[3])
        for line in to_line_rows(
            EDGE_CASE_DOCUMENTS * 2 + [random_sentence() for _ in range(200)]
        )
    ]
    docs += [
        (9001, "f0.txt", date(2025, 3, 1), "wordless", datetime(2025, 3, 1), "  "),
        (9003, "f0.txt", date(2025, 3, 1), "unshared", None, "solitary"),
        (9004, "nulls.txt", date(2025, 3, 2), "absent", None, None),
    ]
    line_endings = ["\n", "\r", "\r\n", "\n\n", "\n\r", ""]
    texts = [
        "".join(random_sentence() + rng.choice(line_endings) for _ in range(3))
        for _ in range(60)
    ]
    class_lines = [
        f"{skewed_choice(range(16, -40, -1))} {skewed_choice(['Unsorted', *NAMES])}"
        for _ in range(300)
    ]
    point_lines = [",".join(map(str, random_vector(4))) for _ in range(300)]

    changes = [
        (
            i,
            maybe_null(skewed_choice(range(60))),
            maybe_null(skewed_choice(NAMES)),
            maybe_null(changed_at),
            random_time(),
        )
        for i in random_ids(200)
        for changed_at in [START_TIME + timedelta(days=rng.randrange(4))]
    ]
    depot_ids = [10, None, -3, 20, 30]
    pickups = [
        (
            i,
            skewed_choice(depot_ids),
            skewed_choice(feeds),
            maybe_null(picked_at),
            picked_at + delay,
            *coords,
        )
        for i, coords in zip(
            random_ids(505),
            INVALID_COORDINATES + [random_position() for _ in range(500)],
        )
        for picked_at, delay in [
            (random_time(), timedelta(minutes=skewed_choice([1, -5, 10, 11, 9000])))
        ]
    ]
    pickups.append((9000, 77, "lone", datetime(2025, 1, 1), START_TIME, 0.5, 0.5))
    pickups.append((-(2**63), 10, "news", datetime.min, START_TIME, 0.0, -0.0))
    pickups.append(
        (2**63 - 1, 10, "news", datetime(9999, 12, 31), START_TIME, 5e-324, 0.0)
    )
    depots = [
        (10, 0.0, 0.0),
        (-3, 0.0, 0.0),
        (20, 1.0, 1.0),
        (30, -1.0, 1.0),
        (40, None, 0.0),
    ]
    depots += [(100 + i, *random_position()) for i in range(40)]
    sites = [
        (i, skewed_choice(["big", "Big", ""]), *random_position())
        for i in random_ids(70)
    ]
    sites += [
        (1000 + i, "unplaced", *coords) for i, coords in enumerate(INVALID_COORDINATES)
    ]

    vectors = [
        (i, label, random_time().date(), random_vector(32, feeds.index(label)))
        for i in random_ids(260)
        for label in [skewed_choice(feeds)]
    ]
    vectors += [
        (2000 + i, "news", START_TIME.date(), vec)
        for i, vec in enumerate(invalid_vectors(32))
    ]
    vectors.append((3001, "lone", START_TIME.date(), [0.0] * 32))
    member_ids = [row[0] for row in vectors] + [None, 99999]
    members = [
        (skewed_choice(range(40)), skewed_choice(member_ids)) for _ in range(330)
    ]
    members += [(100, None), (101, 2000), (102, 3001), (102, 3001)]

    return {
        "doc_lines": docs,
        "documents": list(enumerate([None, "", "\n", "\r\n\r\n", *texts])),
        "class_lines": to_line_rows(EDGE_CASE_CLASS_LINES + class_lines),
        "point_lines": to_line_rows(EDGE_CASE_POINT_LINES + point_lines),
        "label_changes": changes + changes[:20],
        "pickups": pickups + pickups[:30] + [pickups[40]] * 250,
        "depots": depots,
        "site_plans": sites,
        "feature_vectors": vectors,
        "probe_vectors": list(
            enumerate(invalid_vectors(32) + [random_vector(32) for _ in range(40)])
        ),
        "shortlists": members,
        "embeddings": list(
            enumerate(
                invalid_vectors(64) + [random_vector(64) for _ in range(150)], -20
            )
        ),
        "events": [
            (skewed_choice(random_ids(9)), maybe_null(skewed_choice(NAMES)))
            for _ in range(1200)
        ],
    }


def make_single_row_tables() -> dict[str, list[tuple]]:
    """Build tables with one distinct valid row each, so that there are no pairs."""
    start_date = START_TIME.date()
    return {
        "doc_lines": [(7, "f.txt", start_date, "news", START_TIME, "   ")],
        "documents": [(1, "word")],
        "class_lines": [(1, "f.txt", start_date, "1 Unsorted")],
        "point_lines": [(1, "f.txt", start_date, "1,2,3,4")],
        "label_changes": [(1, 1, "a", START_TIME, START_TIME)],
        "events": [(-1, "")],
        "pickups": [(1, None, None, START_TIME, START_TIME, 1.0, 2.0)] * 2,
        "site_plans": [(1, "only", 0.0, 0.0)],
        "feature_vectors": [(7, "a", start_date, [1.0] * 32)],
        "probe_vectors": [(1, [0.0] * 32)],
        "shortlists": [(1, 7)],
        "embeddings": [(1, [1.0] * 64)],
    }
