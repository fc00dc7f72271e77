"""A small synthetic dataset of edge cases. Many rows are intentionally malformed."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INFINITY = float("nan"), float("inf")
SHARED_ACCOUNT, HUGE_ID = 7, 2**63 - 1
MONDAY = 1_736_121_600
WEEK = 604_800

_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_LINE_SCHEMA = {"file_name": _TEXT, "line_no": _LONG, "raw_line": _TEXT}
_ENTRIES_TYPE = pa.list_(pa.struct({"movie_id": _LONG, "score": _DOUBLE}))

SCHEMAS = {
    "ratings": {"user_id": _LONG, "movie_id": _LONG, "rating": _DOUBLE, "ts": _LONG},
    "movies": {"movie_id": _LONG, "title": _TEXT, "genres": _TEXT},
    "links": {"movie_id": _LONG, "imdb_id": _TEXT, "tmdb_id": _LONG},
    "tags": {"user_id": _LONG, "movie_id": _LONG, "tag": _TEXT, "ts": _LONG},
    "rating_feed": {
        "event_id": _LONG,
        "user_id": _LONG,
        "movie_id": _LONG,
        "op": _TEXT,
        "rating": _DOUBLE,
        "ts": _LONG,
        "received_at": pa.timestamp("us", "UTC"),
    },
    "user_pairs": {"user_1": _LONG, "user_2": _LONG, "pair_type": _TEXT},
    "served_lists": {
        "list_id": _LONG,
        "user_id": _LONG,
        "model_name": _TEXT,
        "served_ts": _LONG,
        "recommendations": _ENTRIES_TYPE,
    },
    "rating_lines": _LINE_SCHEMA,
    "movie_lines": _LINE_SCHEMA,
    "tag_lines": _LINE_SCHEMA,
    "link_lines": _LINE_SCHEMA,
}


def _ratings(rng):
    def make_history(user_id, movie_ids):
        rating_values = [0.5, 1.0, 2.5, 3.0, 4.0, 5.0] * 8 + [
            None,
            NAN,
            INFINITY,
            -1.0,
            3.25,
        ]
        timestamps = [None, 0, 2**33, *range(40)]
        return [
            (user_id, movie_id, rng.choice(rating_values), rng.choice(timestamps))
            for movie_id in movie_ids
        ]

    rows = (
        make_history(1, range(2500))
        + make_history(HUGE_ID, range(2500))
        + make_history(-3, range(2499))
    )
    rows += make_history(2, range(400, 2900)) + make_history(
        4, [*range(800, 3300), 2**40, -5]
    )
    rows += make_history(5, [None] * 2500) + make_history(6, [None] * 500)
    rows += (
        make_history(8, range(700))
        + make_history(9, range(1000))
        + make_history(10, range(499))
        + make_history(11, range(5000, 5500))
    )
    rows += [
        (12, movie_id, None if movie_id < 400 else 4.0, movie_id)
        for movie_id in range(500)
    ]
    rows += [(13, movie_id, 3.0, 5) for movie_id in range(30)]
    for user_id in range(100, 140):
        rows += make_history(
            user_id,
            rng.sample([None, *range(40)], rng.choice([1, 4, 9, 10, 19, 20, 33])),
        )
    rows += make_history(None, [None] * 1100 + [1] * 50)
    rows += [(SHARED_ACCOUNT, 3, 4.0, 38)] * 6000 + make_history(
        SHARED_ACCOUNT, rng.choices(range(60), k=4000)
    )
    rng.shuffle(rows)
    return rows


def _make_movies():
    edge_cases = [
        (0, "Year Zero (0000)", "Drama|Drama||Comedy"),
        (1, "Trailing (1999)  ", "(no genres listed)"),
        (2, "Range (1999-2001)", None),
        (3, None, ""),
        (4, "Line break (1999)\n", "drama| Drama"),
        (5, "Other digits (١٩٩٩)", "Été|War"),
        (6, "(1984) first (19845)", "|"),
    ]
    genres = ["Drama", "Comedy|War", "Action|Drama|Western", "Horror"]
    return edge_cases + [
        (movie_id, f"Title {movie_id} (2001)", genres[movie_id % 4])
        for movie_id in [*range(8, 3000), 9000]
    ]


def _make_tags(rng):
    texts = [
        None,
        "",
        " \t",
        "Café",
        "CAFÉ",
        "cafe",
        " two\t\n words ",
        "two words",
        "İyi",
        "ΟΔΟΣ",
        "😀",
        "￮",
    ]
    texts += ["a b", "x" * 5000, *"abcdef"]
    user_ids = [None, 1, 2, 100, 999]
    movie_ids = [None, 1, 2, 7777, 9000]
    return [
        (rng.choice(user_ids), rng.choice(movie_ids), rng.choice(texts), None)
        for _ in range(400)
    ]


def _make_feed_events(rng):
    events = []
    for event_id in range(4000):
        received_ts = MONDAY + rng.choice([0, WEEK, 2 * WEEK])
        ts = rng.choice(
            [
                None,
                20,
                *(
                    received_ts + offset
                    for offset in (-WEEK - 1, -WEEK, -1, 0, WEEK, WEEK + 1)
                ),
            ]
        )
        rating_key = rng.choice([None, 1, 8, 100, 555, SHARED_ACCOUNT]), rng.choice(
            [None, *range(120)]
        )
        user_id, movie_id = (SHARED_ACCOUNT, 3) if event_id % 3 == 0 else rating_key
        op = rng.choice(["rate"] * 6 + ["delete", "RATE", None])
        rating = (
            rng.choice([1.0, 3.5, 4.0, 10.0, None, NAN]) if op != "delete" else None
        )
        events.append(
            (
                event_id,
                user_id,
                movie_id,
                op,
                rating,
                ts,
                datetime.fromtimestamp(received_ts + 0.75, timezone.utc),
            )
        )
    return events + rng.sample(events, 300)


def _make_served_lists(rng):
    def make_entry():
        movie_id = rng.choice([None, 3, 3, 7777, *range(150)])
        score = rng.choice([None, NAN, 0.5, 3.7, 6.0])
        return (movie_id, score) if rng.random() > 0.02 else None

    def make_entries(length):
        return [make_entry() for _ in range(length)]

    lists = [
        (0, 1, "null", MONDAY, None),
        (1, 1, "empty", MONDAY, []),
        (2, None, "no user", MONDAY, make_entries(5)),
    ]
    for list_id in range(3, 1300):
        user_id, length = rng.choice([1, 8, 100, 101]), rng.choice([3, 400])
        if list_id > 60:
            user_id, length = SHARED_ACCOUNT, 2
        served_ts = MONDAY + rng.choice([0, 1, WEEK, 9 * WEEK])
        lists.append(
            (
                list_id,
                user_id,
                rng.choice(["model", "Model"]),
                served_ts,
                [*make_entries(length), (3, 2.0)],
            )
        )
    return lists


def _make_user_pairs(rng):
    user_ids = [None, 1, 2, -3, HUGE_ID, 5, 6, 12, 13, 998, 999, *range(100, 112)]
    pair_types = ["friends", "Friends", "household", None]
    pairs = [
        (rng.choice(user_ids), rng.choice(user_ids), rng.choice(pair_types))
        for _ in range(250)
    ]
    return (
        pairs
        + [(SHARED_ACCOUNT, user_id, "friends") for user_id in user_ids]
        + [(5, 6, "strangers"), (1, 1, "alone")]
    )


def _make_line_rows(files):
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ][::-1]


def _make_raw_files():
    header = "userId,movieId,rating,timestamp"
    ratings = [
        header,
        "1,10,4.0,1000",
        "1,10,4.0,1000",
        "",
        header,
        "2,x,3.5,1",
        "3,30",
        "4,40,2.0,2147483648,extra",
    ]
    ratings += [
        '"5","50","1.0","4"',
        '-6,1.5,"3,5",',
        f"{HUGE_ID + 1},{HUGE_ID},-1,0",
        ",,,",
        "#1,2,3,4",
    ]
    movies = [
        "movieId,title,genres",
        '8,"Title 8 (2001)",Drama',
        "9,First,War",
        '9,"Say ""hi"", ok",A||B|A',
        "10,,",
    ]
    movies += [
        '11,"",(no genres listed)',
        "+12, padded ,Drama",
        "x,Bad id,Drama",
        "13,Short",
        "14,Long,Drama,extra",
    ]
    movies += [
        "",
        "3,,",
        "99999999999999999999,Huge,Drama",
        f'7000,"{"long, " * 2000}",back\\slash',
        '7001,"""",|',
    ]
    tags = [
        "userId,movieId,tag,timestamp",
        "1,2,NA,3",
        "1,2,null,3",
        "1,2,   ,3",
        "1,2,ends with \\,3",
        '1,2,"",3',
    ]
    tags += ['1,2,"a \\"" b, c",3', "1,2,café 😀\tx,3", '1,2," q ",x']
    return {
        "rating_lines": {
            "a b+c%20=é.csv": ratings,
            "blank header.csv": ["", "7,70,5.0,7"],
            "only header.csv": [header],
            "long.csv": [header, *(f"{n},{n % 7},3.0,{n}" for n in range(2500))],
        },
        "movie_lines": {
            "a.csv": movies,
            "B.csv": ["movieId,title,genres", "", "", "", "9,Earlier file,Drama"],
        },
        "tag_lines": {"tags.csv": tags},
        "link_lines": {
            "links.csv": [
                "movieId,imdbId,tmdbId",
                "1,0000417,5",
                "2,,",
                '3,"007",x',
                "4",
            ]
        },
    }


def write_tables(output_dir, tables):
    """Write every table in ``SCHEMAS`` to Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )


def write_edge_case_tables(output_dir):
    rng = random.Random(1)
    tables = {
        "ratings": _ratings(rng),
        "movies": _make_movies(),
        "links": [
            (1, "0000417", 5),
            (2, None, None),
            (3, "0000417", 5),
            (7777, "1", 1),
        ],
        "tags": _make_tags(rng),
        "rating_feed": _make_feed_events(rng),
        "user_pairs": _make_user_pairs(rng),
        "served_lists": _make_served_lists(rng),
    }
    write_tables(
        output_dir,
        tables
        | {name: _make_line_rows(files) for name, files in _make_raw_files().items()},
    )
