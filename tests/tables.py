"""Helpers for building small test datasets. All rows are synthetic, and malformed rows are intentional."""

import json
import random
from datetime import timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import at, clock

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RATING_FIELDS = [
    ("user_id", pa.int64()),
    ("item_id", pa.int64()),
    ("rating", pa.float32()),
]
_LINE_FIELDS = [
    ("line_id", pa.int64()),
    ("file_name", pa.string()),
    ("line", pa.string()),
]
_FEATURES_FIELD = ("features", pa.list_(pa.float32()))

TABLE_FIELDS = {
    "interactions": [
        *_RATING_FIELDS,
        ("sent_at", pa.string()),
        ("arrived_at", _TIMESTAMP_TYPE),
    ],
    "topic_records": [
        ("record_offset", pa.int64()),
        ("partition_no", pa.int32()),
        ("arrived_at", _TIMESTAMP_TYPE),
        ("payload", pa.binary()),
    ],
    "ratings": [*_RATING_FIELDS, ("rated_at", pa.int64())],
    "rating_lines": _LINE_FIELDS,
    "user_factors": [("user_id", pa.int64()), _FEATURES_FIELD],
    "item_factors": [("item_id", pa.int64()), _FEATURES_FIELD],
    "trend_lines": _LINE_FIELDS,
    "activity_lines": _LINE_FIELDS,
    "alert_lines": [("line_id", pa.int64()), ("line", pa.string())],
}

# The first ID in each list is a hot key that accounts for about a third of all rows.
USER_IDS = [2**63 - 1, -(2**63), -7, 0, 2**53, 2**53 + 1, *range(1, 40)]
ITEM_IDS = [2**62 + 1, 2**62, -(2**40), -1, 0, *range(1, 60)]


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(TABLE_FIELDS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every standard table as Parquet, leaving it empty if no rows are provided."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_FIELDS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_event(
    user_id: int, item_id: int, rating: float, arrived: float, sent: float | None = None
) -> tuple:
    return (
        user_id,
        item_id,
        rating,
        clock(arrived if sent is None else sent),
        at(arrived),
    )


def payload(user_id, item_id, rating, sent_at) -> bytes:
    return json.dumps(
        {"user_id": user_id, "item_id": item_id, "rating": rating, "timestamp": sent_at}
    ).encode()


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate unordered tables with extreme IDs, hot keys, ties, duplicates, nulls and boundary timestamps."""
    rng = random.Random(7)

    def sample_skewed_id(ids):
        return ids[0] if rng.random() < 1 / 3 else rng.choice(ids)

    def make_rating():
        edge_case = rng.choice([float("nan"), -1.0, 0.0, 0.3, 4.6, 10.0])
        return (
            sample_skewed_id(USER_IDS),
            sample_skewed_id(ITEM_IDS),
            edge_case if rng.random() < 0.1 else rng.randint(1, 10) / 2,
        )

    def inject_nulls(row):
        return tuple(None if rng.random() < 0.02 else value for value in row)

    def add_duplicates_and_shuffle(rows):
        rows = rows + rng.sample(rows, len(rows) // 5)
        return rng.sample(rows, len(rows))

    def make_interaction():
        arrived = rng.choice([-700, -100, -90, -30, -20, -10, 0, 10, 70, 500, 510])
        arrived += rng.choice([0, 0, 4.5, 9.999])
        sent = clock(arrived - rng.choice([0, 0, 0, 0, 1, 10, 11, 25, 45, 9000, -15]))
        invalid_timestamp = rng.choice(
            ["", "2023-02-30 10:00:00", f" {sent}", f"{sent}\n", "2023-12-31 24:00:00"]
        )
        return *inject_nulls(
            (*make_rating(), invalid_timestamp if rng.random() < 0.05 else sent)
        ), at(arrived)

    def make_topic_record(offset, row):
        encoded = payload(*row[:4]).replace(b"NaN", b'"NaN"')
        edge_case = rng.choice(
            [
                None,
                b"",
                encoded[:-9],
                b"[%s]" % encoded,
                encoded + b"x",
                encoded.replace(b":", b" : "),
                b"\xff",
            ]
        )
        return (
            offset * 3,
            offset % 4,
            row[4],
            edge_case if rng.random() < 0.1 else encoded,
        )

    def make_csv_line():
        fields = [str(value) for value in (*make_rating(), rng.randint(0, 5))]
        quoted = ",".join(f'"{field}"' for field in fields)
        padded = " , ".join(fields)
        edge_case = rng.choice(
            [
                "",
                "userId,movieId,rating,timestamp",
                quoted,
                padded,
                ";".join(fields),
                '1,2,"3,5",4',
            ]
        )
        return edge_case if rng.random() < 0.2 else ",".join(fields)

    def make_window_line(key, ids, metrics):
        start = rng.randint(-10, 5) * 10
        zone = timezone(timedelta(hours=rng.choice([0, 2, -9])))
        bounds = {
            name: at(start + offset).astimezone(zone).isoformat()
            for name, offset in (("start", 0), ("end", 30))
        }
        fields = {"window": bounds, key: sample_skewed_id(ids)} | {
            name: rng.choice(values) for name, values in metrics.items()
        }
        if rng.random() < 0.3:
            fields[rng.choice(list(fields))] = rng.choice([None, "3", [], True])
        text = json.dumps(fields, separators=(",", ":"))
        return rng.choice(["", text[:40], f"[{text}]"]) if rng.random() < 0.1 else text

    def make_alert_line():
        user_id = sample_skewed_id(USER_IDS)
        item_id = sample_skewed_id(ITEM_IDS)
        count = rng.randint(2, 30)
        messages = [
            f"Item {item_id} is trending with avg rating 4.75 and {count} interactions",
            f"User {user_id} has unusually high activity with {count} interactions",
            f"User {user_id} rated item {item_id} multiple times ({count} times)",
            f"User {user_id} rated item {item_id} multiple times ({count} times)\n",
            'ルミカ "note"',
        ]
        values = inject_nulls(
            (clock(rng.randint(0, 99)), "ANY_TYPE", rng.choice(messages))
        )
        text = json.dumps(dict(zip(("timestamp", "alert_type", "message"), values)))
        edge_cases = ["", " \t", f"  {text} ", text[:30], text * 2, "{}", "null"]
        return rng.choice(edge_cases) if rng.random() < 0.2 else text

    def assign_to_files(lines, *file_names):
        return [
            (i * 2, rng.choice(file_names), line)
            for i, line in enumerate(add_duplicates_and_shuffle(lines))
        ]

    def make_factors(ids):
        vectors = [[rng.randint(0, 8) / 8 for _ in range(10)] for _ in ids]
        vectors[2], vectors[7:20:2] = [0.0] * 10, [vectors[1]] * 7
        return [
            (key, vector)
            for i, (key, vector) in enumerate(zip(ids, vectors))
            if i % 5 != 4
        ]

    means = [4.125, 2.675, 3.0, 5.0]
    counts = [1, 2, 3, 40]
    item_metrics = {
        "avg_rating": means,
        "interaction_count": counts,
        "trending_score": [200.0, 6.5, 300.125, None],
    }
    user_metrics = {"interactions_count": counts, "avg_rating": means}
    file_names = "a.json", "b.json", "c.json", "d.json.tmp"
    coordinated_events = [
        make_event(user_id, item_id, 5.0, user_id // 4 * 10)
        for user_id in range(8, 15)
        for item_id in (50, 50, 51, 51)
    ]
    return {
        "interactions": add_duplicates_and_shuffle(
            [make_interaction() for _ in range(1000)] + coordinated_events
        ),
        "topic_records": [
            make_topic_record(*indexed_row)
            for indexed_row in enumerate(
                add_duplicates_and_shuffle([make_interaction() for _ in range(800)])
            )
        ],
        "ratings": add_duplicates_and_shuffle(
            [inject_nulls((*make_rating(), rng.randint(0, 9))) for _ in range(900)]
        ),
        "rating_lines": assign_to_files(
            [make_csv_line() for _ in range(700)], "a.csv", "b c.csv"
        ),
        "user_factors": make_factors([*USER_IDS, 1000, 1001]),
        "item_factors": make_factors([*ITEM_IDS, 1000]),
        "trend_lines": assign_to_files(
            [make_window_line("item_id", ITEM_IDS, item_metrics) for _ in range(300)],
            *file_names,
        ),
        "activity_lines": assign_to_files(
            [make_window_line("user_id", USER_IDS, user_metrics) for _ in range(300)],
            *file_names,
        ),
        "alert_lines": list(
            enumerate(
                add_duplicates_and_shuffle([make_alert_line() for _ in range(150)])
            )
        ),
    }
