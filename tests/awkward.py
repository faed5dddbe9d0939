"""Small test tables covering the edge cases their schemas allow.

All data is synthetic, including the corrupt files and malformed payloads.
"""

from __future__ import annotations

import io
import json
import math
import random
import zipfile
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HEADER = "userId,movieId,rating,timestamp"
BASE_TIME = datetime(2024, 12, 19, 19, 20, tzinfo=UTC)
SPECIAL_FLOATS = [None, math.nan, math.inf, -math.inf]

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_RATING_FIELDS = {
    "row_id": _LONG,
    "user_id": _LONG,
    "movie_id": _LONG,
    "rating": pa.float32(),
    "rated_at": _INT,
}
_LABELS_TYPE = pa.list_(pa.struct({"label_name": _TEXT, "label_value": _TEXT}))
_NOTE_FIELDS = dict.fromkeys(
    ("title", "description", "completed", "created_date"), _TEXT
)
SCHEMAS = {
    "ratings": _RATING_FIELDS,
    "predictions": {**_RATING_FIELDS, "prediction": pa.float32()},
    "movies": {"movie_id": _LONG, "title": _TEXT, "genres": _TEXT},
    "user_factors": {"user_id": _LONG, "features": pa.list_(pa.float32())},
    "movie_factors": {"movie_id": _LONG, "features": pa.list_(pa.float32())},
    "dataset_archives": {
        "archive_id": _LONG,
        "file_name": _TEXT,
        "zip_bytes": pa.binary(),
    },
    "rating_lines": {"file_id": _LONG, "line_no": _LONG, "line_text": _TEXT},
    "notes": {"id": _LONG, **_NOTE_FIELDS},
    "note_live_writes": {"id": _LONG, "deleted": pa.bool_(), **_NOTE_FIELDS},
    "note_calls": {
        "call_id": _LONG,
        "called_at": _TIME,
        **dict.fromkeys(("http_method", "id_text", "payload"), _TEXT),
    },
    "requests": {
        "request_id": _LONG,
        "ts": _TIME,
        "logged_at": _TIME,
        **dict.fromkeys(("instance", "http_method", "url_path", "endpoint"), _TEXT),
        "http_status": _INT,
        "duration_s": pa.float64(),
        "request_bytes": _LONG,
        "response_bytes": _LONG,
    },
    "metric_series": {"series_id": _LONG, "metric": _TEXT, "label_set": _LABELS_TYPE},
    "metric_samples": {"series_id": _LONG, "ts": _TIME, "val": pa.float64()},
}

USER_IDS = [
    7,
    -5,
    0,
    2**31,
    2**53 + 1,
    2**53 + 2,
    2**63 - 1,
    -(2**63),
    *range(100, 130),
]
MOVIE_IDS = [7, -1, 0, 2**40, 2**62, *range(100, 125)]


def add_file(data_dir: Path | str, table_name: str, rows: Sequence[tuple]) -> None:
    """Append the rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(SCHEMAS[table_name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table as up to three part files and return the data directory."""
    for table_name, rows in rows_by_table.items():
        for part in range(min(len(rows), 3) or 1):
            add_file(data_dir, table_name, rows[part::3])
    return str(data_dir)


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive from the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all input tables, with rows in random order."""
    rng = random.Random(seed)
    series, samples = _time_series(rng)
    scores = [
        *SPECIAL_FLOATS,
        -1.0,
        0.0,
        0.5,
        4.0,
        4.0,
        4.0,
        5.0,
        5.5,
        1e30,
        *(i / 8 for i in range(40)),
    ]
    rows_by_table = {
        "ratings": _ratings(rng, 900) + _chain_and_band_ratings(),
        "predictions": [(*row, rng.choice(scores)) for row in _ratings(rng, 400)],
        "movies": _movies(rng),
        "user_factors": _factors(rng, USER_IDS),
        "movie_factors": _factors(rng, MOVIE_IDS),
        "dataset_archives": _archives(rng),
        "rating_lines": _rating_lines(rng),
        "notes": _notes(rng),
        "note_calls": _note_calls(rng),
        "requests": _requests(rng),
        "metric_series": series,
        "metric_samples": samples,
    }
    rows_by_table["note_live_writes"] = _live_writes(rows_by_table["notes"])
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _ratings(rng: random.Random, n_rows: int) -> list[tuple]:
    rating_values = [
        *SPECIAL_FLOATS,
        -1.0,
        0.0,
        5.5,
        3.7,
        *(3 * [i / 2 for i in range(1, 11)]),
    ]
    timestamps = [
        None,
        0,
        -86400,
        2**31 - 1,
        1704067199,
        1704067200,
        *range(1600000000, 1700000000, 9999999),
    ]
    row_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-1000, 10**6), n_rows - 2)]
    return [
        (
            row_id,
            7 if rng.random() < 1 / 3 else rng.choice([None, *USER_IDS]),
            100 if rng.random() < 1 / 3 else rng.choice([None, *MOVIE_IDS]),
            rng.choice(rating_values),
            rng.choice(timestamps),
        )
        for row_id in row_ids
    ]


def _chain_and_band_ratings() -> list[tuple]:
    """Build ratings that form a long isolated path graph, and a band where pruning cascades from both ends."""
    chain_edges = [
        (5000 + i, 6000 + i + offset) for i in range(12) for offset in (0, 1)
    ]
    band_edges = [
        (7000 + i, 8000 + i + offset) for i in range(8) for offset in range(5)
    ]
    return [
        (-5000 - i, user_id, movie_id, 4.0, 5)
        for i, (user_id, movie_id) in enumerate(chain_edges + band_edges)
    ]


def _movies(rng: random.Random) -> list[tuple]:
    titles = [
        None,
        "",
        'A "quoted", title',
        "Two\nlines",
        "Žluťoučký 😀",
        "Same",
        "Same",
    ]
    genres = [
        None,
        "",
        "|",
        " Drama |drama|DRAMA",
        "Comedy|Drama",
        "unknown",
        "ÉPOPÉE|a\tb",
    ]
    return [
        (movie_id, rng.choice(titles), rng.choice(genres))
        for movie_id in [*MOVIE_IDS[2:], 999]
    ]


def _factors(rng: random.Random, ids: Sequence[int]) -> list[tuple]:
    vectors = [[rng.randrange(-2, 9) / 8 for _ in range(10)] for _ in ids]
    base = vectors[0]
    doubled = [2 * x for x in vectors[0]]
    invalid_vectors = [
        [],
        base[:9],
        [*base, 1.0],
        *([value, *base[1:]] for value in SPECIAL_FLOATS),
    ]
    edge_cases = [[0.0] * 10, base, base, doubled, *invalid_vectors]
    vectors[-len(edge_cases) :] = edge_cases
    return [row for i, row in enumerate(zip(ids, vectors)) if i not in (8, 9, 10)]


def _csv_line(rng: random.Random) -> str:
    if rng.random() < 0.6:
        return f"{rng.randrange(1, 15)},{rng.randrange(1, 12)},{rng.randrange(1, 11) / 2},{rng.randrange(99)}"
    cells = [
        "",
        "1",
        "-2",
        "007",
        "12.0",
        "4.",
        ".5",
        "1e3",
        "+1",
        " 1",
        "NaN",
        "٣",
        '"3"',
        '"4,5"',
        '""',
    ]
    cells += ['a"b', '"open', '"say ""hi"""', str(2**31), str(2**63), "9" * 30]
    return ",".join(rng.choices(cells, k=rng.choice([1, 3, 4, 4, 4, 5])))


def _rating_lines(rng: random.Random) -> list[tuple]:
    first_lines = [
        HEADER,
        f"{HEADER}\r",
        f"{HEADER}\r\r",
        "movieId,userId,rating,timestamp",
        None,
        "",
        "1,2",
    ]
    rows = [
        (90, 1, HEADER),
        (91, 2, HEADER),
        (91, 3, "1,2,3,4"),
        (92, 1, None),
        (93, 1, '"a,b",,c'),
    ]
    for file_id, first_line in enumerate(first_lines):
        data_lines = [
            _csv_line(rng) + rng.choice(["", "", "\r"])
            for _ in range(200 if file_id == 0 else 20)
        ]
        lines = [first_line, *data_lines, None, "", "\r", HEADER, '"' + "x" * 50_000]
        rows += [
            (file_id, line_no, line) for line_no, line in enumerate(lines, start=1)
        ]
    numeric_lines = ["n,x", "1,1", f"{2**63 - 1},{2**63}", "-0,2"]
    return rows + [
        (94, line_no, line) for line_no, line in enumerate(numeric_lines, start=1)
    ]


def _archives(rng: random.Random) -> list[tuple]:
    def make_ratings_csv(
        n_lines: int, line_sep: str = "\n", header: str = HEADER
    ) -> str:
        return line_sep.join([header, *(_csv_line(rng) for _ in range(n_lines))])

    valid_zip = make_zip(
        {
            "d/": "",
            "d/ratings.csv": make_ratings_csv(300) + "\n\n",
            "d/empty": "",
            "../up.txt": "x",
        }
    )
    uncompressed_zip = make_zip(
        {"ratings.csv": make_ratings_csv(5), "b": "intact?"}, zipfile.ZIP_STORED
    )
    archives = [
        valid_zip,
        make_zip(
            {
                "é/ratings.csv": make_ratings_csv(20, "\r\n"),
                "Z/ratings.csv": make_ratings_csv(20),
                "in.zip": valid_zip,
            }
        ),
        make_zip(
            {
                "ratings.csv": make_ratings_csv(
                    9, header="movieId,userId,rating,timestamp"
                )
            }
        ),
        make_zip(
            {
                "ratings.csv": HEADER,
                "old_ratings.csv": make_ratings_csv(4),
                "x/ratings.csv": "",
            }
        ),
        make_zip(
            {
                "ratings.csv": HEADER.encode() + b"\n1,2,\xff,4\n\r\n5,6,1.5,8\r\n",
                "/abs": b"\x00\xff",
            }
        ),
        make_zip({}),
        uncompressed_zip.replace(b"intact?", b"broken!"),
        valid_zip[:-30],
        valid_zip,
        b"no archive",
        b"",
        None,
    ]
    return [
        (10 * i - 20, "delivery.zip", content) for i, content in enumerate(archives)
    ]


def _notes(rng: random.Random) -> list[tuple]:
    texts = [
        None,
        "",
        "ab",
        "   ",
        "fine",
        "😀😀😀",
        "😀😀",
        "x" * 50,
        "x" * 51,
        'a"b\\c\n\t',
        "ée",
    ]
    dates = [
        None,
        "2024-02-29 23:59",
        "2023-02-29 10:00",
        "2024-1-01 10:00",
        "2024-01-01 24:00",
    ]
    dates += [
        "2024-01-01 10:00\n",
        "2024-01-01T10:00",
        "２024-01-01 10:00",
        "2024-03-10 02:30",
    ]
    flags = [None, "", "True", "123456789"]
    ids = [-3, 0, 17, *range(1, 15), 20]
    return [
        (i, rng.choice(texts), rng.choice(texts), rng.choice(flags), rng.choice(dates))
        for i in ids
    ]


def _live_writes(notes: Sequence[tuple]) -> list[tuple]:
    """Build no-op writes, updates and deletes for existing notes, plus new notes, the last of which is deleted."""
    noop_writes = [(i, False, *fields) for i, *fields in notes if i in (1, 2, 3)]
    upserts = [
        (i, False, f"live 😀 {i}", None, "", "2024-12-21 00:00")
        for i in (-3, 4, 5, 6, 17, 18, 21, 23)
    ]
    return [
        *noop_writes,
        *upserts,
        *((i, True, "left over", None, None, None) for i in (0, 7, 8, 9, 22, 25)),
    ]


def _random_payload(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        valid = '{"title": "abc", "description": "def"}'
        duplicate_keys = '{"title": 1, "title": "last one", "description": "def", "x": {"a": 1, "a": 2}}'
        return rng.choice(
            [
                None,
                "",
                "null",
                "{}",
                f"[{valid}]",
                valid[:-1],
                f"{valid} x",
                valid * 2,
                duplicate_keys,
            ]
        )
    values = [*(30 * ["sound"]), "ab", "   ", "😀😀😀", "x" * 50, "x" * 51, "true"]
    values += [True, False, None, 123, [], {}]
    fields = [
        field
        for field in ("title", "description", "completed", "Title")
        if rng.random() < 0.93
    ]
    payload = {field: rng.choice(values) for field in fields}
    if payload.get("title") == "sound":
        payload["title"] = f"title {rng.randrange(1000)}"
    return json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _note_calls(rng: random.Random) -> list[tuple]:
    edge_case_ids = [
        None,
        "",
        "0",
        "-3",
        "007",
        "1.5",
        "one",
        " 1",
        "1\n",
        "٣",
        "9" * 18,
        "9" * 19,
    ]
    methods = [
        "GET",
        "GET",
        "POST",
        "PUT",
        "PUT",
        "PUT",
        "PUT",
        "DELETE",
        "PATCH",
        "get",
    ]
    # These windows span Newfoundland's spring and fall DST transitions.
    window_starts = [
        datetime(2024, 3, 10, 2, tzinfo=UTC),
        datetime(2024, 11, 3, 2, tzinfo=UTC),
    ]
    rows = []
    for call_id in range(-50, 1750, 3):
        method = rng.choice(methods)
        is_hot_key = rng.random() < 1 / 3 and (method != "DELETE" or call_id > 1400)
        id_text = (
            rng.choice(edge_case_ids)
            if rng.random() < 0.15
            else "17" if is_hot_key else str(rng.randrange(1, 60))
        )
        called_at = rng.choice(window_starts) + timedelta(seconds=rng.uniform(0, 18000))
        rows.append((call_id, called_at, method, id_text, _random_payload(rng)))
    return rows + rng.choices(rows, k=60)


def _requests(rng: random.Random) -> list[tuple]:
    user_ids = [
        "7",
        "7",
        "007",
        "-5",
        "-0",
        "999",
        "5000",
        "9" * 19,
        "1.5",
        "abc",
        "",
        "7/x",
        "7\n",
        "ü",
    ]
    durations = [
        *SPECIAL_FLOATS,
        -1.0,
        -0.0,
        0.0,
        0.1,
        0.1,
        10.0,
        11.0,
        *(rng.random() for _ in range(30)),
    ]
    delays = [0, 1, 600, 600.000001, 7200, -5]
    # Traffic bursts around hour boundaries, separated by hours with no requests.
    burst_offsets = [0, 0, 2370, 2400, 6000, 16790]
    rows = []
    for request_id in range(700):
        ts = BASE_TIME + timedelta(
            seconds=rng.choice(burst_offsets) + rng.choice([0, 10, rng.uniform(0, 200)])
        )
        rows.append(
            (
                request_id * 2**40,
                ts,
                ts + timedelta(seconds=rng.choice(delays)),
                "early" if ts.hour == 19 and rng.random() < 0.5 else "main",
                rng.choice(["GET", "GET", "GET", "get"]),
                rng.choice(["/predictions/", "/Predictions/"])
                + rng.choice(user_ids)
                + rng.choice(["", "/"]),
                rng.choice([None, "none", "/notes", "/notes/"]),
                rng.choice([*(12 * [200]), 404, 500]),
                rng.choice(durations),
                rng.choice([None, -1, 0, 2**40]),
                rng.choice([None, 5]),
            )
        )
    return rows + rows[:1] * 300 + rng.choices(rows, k=50)


def _time_series(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    handler_label = ("handler", "/predictions/")
    bucket_metric = "http_request_duration_seconds_bucket"
    definitions = [
        ("up", [("instance", "a"), ("job", "api")]),
        ("up", [("instance", None), (None, "x"), None]),
        ("up", []),
        (
            "process_cpu_seconds_total",
            [("instance", "localhost:9090"), ("job", "monitor")],
        ),
        ("process_cpu_seconds_total", [("job", "API")]),
        ("http_request_duration_seconds_count", [handler_label, ("instance", "")]),
        (
            "http_requests_total",
            [
                ("status", "5xx"),
                handler_label,
                ("job", "api"),
                ("job2", "é"),
                ("Z", None),
            ],
        ),
        ("http_requests_total", [handler_label]),
        ("http_requests_total", [("status", "5xx"), ("job", "api")]),
        *(
            (bucket_metric, [handler_label, ("le", le)])
            for le in ("0.1", "1", "1.0", "10", "+Inf", "+Inf", "wide")
        ),
        *((bucket_metric, [("handler", "open"), ("le", le)]) for le in ("0.5", "+Inf")),
        (bucket_metric, [("handler", "only open"), ("le", "+Inf")]),
        (bucket_metric, [("handler", "never open"), ("le", "0.5")]),
        ("unlisted", []),
    ]
    samples = []
    for series_id, (metric, labels) in enumerate(definitions):
        ts, counter, state = BASE_TIME, 0.0, 0
        rate_multiplier = 5 if ("le", "+Inf") in labels else 1
        for _ in range(300):
            interval_s = rng.choices(
                [10, 15, 22.5, 25, 0.000001, 300, 2000], [40, 40, 3, 3, 1, 2, 1]
            )[0]
            ts += timedelta(seconds=interval_s)
            state = (
                rng.choice([0, 1])
                if rng.random() < (0.5, 0.03)[series_id % 2]
                else state
            )
            increment = (
                interval_s * rng.choice([1, 2] if state else [0, 0.5]) * rate_multiplier
            )
            counter = (
                rng.choice([0.0, 3.0])
                if rng.random() < 0.01
                else counter + round(increment)
            )
            value = float(state) if metric == "up" else counter
            samples.append((series_id, ts, value))
            if rng.random() < 0.1:
                samples.append(
                    (series_id, ts, rng.choice([*SPECIAL_FLOATS, value, value - 1]))
                )
    series = [
        (i, metric, labels)
        for i, (metric, labels) in enumerate(definitions)
        if metric != "unlisted"
    ]
    edge_case_samples = [
        (99, datetime(1969, 12, 31, 23, 57, 30, tzinfo=UTC), 1.0),
        (98, BASE_TIME, math.nan),
    ]
    return [*series, (97, "up", [("instance", "silent")])], samples + edge_case_samples
