"""A small data set full of odd rows. Every title, tag and broken line is made up for the tests."""

import csv
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tasteloom.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}

HOT_USER, HOT_MOVIE, ZERO_RATER = 7, 11, 901

EDGE_CASE_MOVIES = [
    (-5, "Harbor, The (1995)", "Drama|Romance"),
    (2**40, "Harbor Lights (2001)", "Drama|Drama"),
    (101, 'Say "Hi", Again (2002)', "Comedy||Romance"),
    (102, "100% Wool (1988)", ""),
    (103, "harbor seals (2010)", "(none listed)"),
    (104, None, None),
    (105, "", " Drama|drama"),
    (106, "Back\\slash [cut]+ (1999)", "War|"),
    (107, "Café \U0001f3ac Night", "Comedy"),
    (108, "Café Ａ Night", "Comedy"),
    (109, "Two\nLines_of (2020)", "\U0001f3ac|Ａ"),
    (110, "Harbor Lights (2001)", "Noir"),
]

FRAGMENT_LISTS = [
    ["Harbor"],
    ["Harbor", "Harbor", "Lights", "H_rbor"],
    ["harbor"],
    [""],
    ["%"],
    ["_", None],
    ["Reel"],
    ["100% W", "Reel 1"],
    ["Reel 2%(19", "l 3 "],
    ["k\\s", "[cut]+"],
    ["\\%", "\\_"],
    ["Caf_ _ Night"],
    ["Café", "\U0001f3ac"],
    ["Two_Lines", "o\nL"],
    ["no such title", ".*"],
    [None],
    [],
    None,
]

EDGE_CASE_LINES = {
    "ratings.csv": [
        "userId,movieId,rating,timestamp",
        "",
        ",,,",
        '"","","",""',
        '"7","11","4.5","1700000000"',
        '7,11,3,""',
        "7,11,-1.0,",
        "007,-5,2.5,0000000001",
        "-9223372036854775808,9223372036854775807,1,9999999999",
        "9223372036854775808,1,1,1",
        "1,-9223372036854775809,1,1",
        "00000000000000000000000003,4,5,6",
        "1,2,3.5,12345678901",
        "1,2,3.5,-1",
        "1, 2 ,3.5,1",
        "1,\t2,3.5,1",
        "+1,2,3.5,1",
        "1,2,.5,1",
        "1,2,5.,1",
        "1,2,1e1,1",
        "1,2,NaN,1",
        "1.0,2,3,1",
        "١,2,3,1",
        "1,2,3.5",
        "1,2",
        "1,2,3.5,1,web",
        "1,2,3.5,1 ",
        "1;2;3.5;1",
        '"1,2,3.5,1',
        '"1"2,2,3.5,1',
        "1,,3.5,1",
        "1,2,,1",
        "userId,movieId,rating,timestamp",
    ],
    "movies.csv": [
        "movieId,title,genres",
        "",
        '-5,"Harbor, The (1995)",Drama|Romance',
        '101,"Say ""Bye"", Again",Comedy',
        '"102",100% Wool (1988),""',
        "104,,",
        "500,First version,Drama",
        "500,Second version,",
        '501,so "odd" a title,"""A""|B"',
        '502,"""",\\',
        "503, padded ,back\\slash",
        ",No id,Drama",
        '504,"Unclosed,Drama',
        '505,"Closed"early,Drama',
        '506,"Odd"quote",Drama',
        "507,Too,many,fields",
        "508,Too few",
        "x509,Bad id,Drama",
        '510,"' + 'long, ""quoted"" ' * 1000 + '",Drama',
    ],
    "links.csv": [
        "movieId,imdbId,tmdbId",
        "1,0001234,55",
        "1,0001234,55",
        '"2","tt,1",',
        ",,",
        "3,0000001,12.0",
        "4,1",
    ],
    "tags.csv": [
        "userId,movieId,tag,timestamp",
        '1,2,"quiet, ""slow""",1700000000',
        '1,2,so "odd",1700000000',
        '1,2,so "odd", really,1700000000',
        "1,2, ,",
        '1,2,"open,1700000000',
        "1,2,late,2024-01-01",
    ],
}


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return rows for all eight tables, skewed towards one user, one movie and one duplicated row."""
    rng = random.Random(1)
    movies = EDGE_CASE_MOVIES + [
        (
            n,
            f"Reel {n} ({1960 + n})",
            "|".join(rng.sample(["Drama", "Comedy", "War", "Noir"], 2)),
        )
        for n in range(1, 31)
    ]
    movie_ids = [movie[0] for movie in movies]
    user_ids = [-3, 2**41, *range(1, 41)]
    request_user_ids = [None, None, HOT_USER, 1, 2**41, 40, 999]
    requests = [
        (request_id, user_id, fragments, _random_timestamp(rng))
        for request_id, (fragments, user_id) in enumerate(
            (fragments, user_id)
            for fragments in FRAGMENT_LISTS
            for user_id in (None, HOT_USER, rng.choice(request_user_ids))
        )
    ]
    ratings = _make_ratings(rng, user_ids, [*movie_ids[:-3], 777])
    tag_values = [
        "Slow",
        " slow ",
        "SLOW",
        "Èpic",
        "èpic",
        "\tslow",
        "",
        "  ",
        None,
        "zany",
    ]
    tags = [
        (
            *map(rng.choice, ([None, *user_ids], [None, 777, 1, 2, 3], tag_values)),
            _random_timestamp(rng),
        )
        for _ in range(60)
    ]
    return {
        "ratings": ratings,
        "movies": movies,
        "movie_links": [
            (n, rng.choice([None, f"{n:07d}"]), n % 7 or None) for n in range(5, 35)
        ],
        "movie_tags": tags + tags[:10],
        "favourite_requests": requests + requests[::4],
        "user_factors": _make_vectors(rng, [*user_ids[:-4], 555]),
        "movie_factors": _make_vectors(
            rng, [*movie_ids[:8], *movie_ids[10:], 777, 888]
        ),
        "delivery_lines": _make_delivery_lines(rng, ratings),
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet (empty if no rows are given) and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _epoch_seconds(timestamp: datetime) -> int:
    return int((timestamp - datetime(1970, 1, 1)).total_seconds())


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2023, 2, 20) + timedelta(seconds=rng.randrange(50 * 86_400))


def _make_ratings(
    rng: random.Random, user_ids: list[int], movie_ids: list[int]
) -> list[tuple]:
    rating_values = [half_stars / 2 for half_stars in range(1, 11)] * 4 + [
        None,
        -1.0,
        0.0,
        3.75,
        6.0,
    ]
    users = [None, *user_ids, *[HOT_USER] * 20]
    movies = [None, *movie_ids, *[HOT_MOVIE] * 20]
    rows = [
        (
            *map(rng.choice, (users, movies, rating_values)),
            rng.choice([None, *[_random_timestamp(rng)] * 9]),
        )
        for _ in range(700)
    ]
    rows += [(HOT_USER, HOT_MOVIE, 4.0, datetime(2023, 3, 12, 2, 30))] * 350
    rows += [
        (ZERO_RATER, 902, 0.0, None),
        (ZERO_RATER, 1, 0.0, None),
        (None, None, None, None),
    ] * 2
    rows += [
        (903, movie_id, 3.0, _random_timestamp(rng)) for movie_id in movie_ids[:20]
    ]
    rng.shuffle(rows)
    return rows


def _make_vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Generate coarsely quantized vectors so that scores often tie.

    The third is the zero vector, and the next two have the same direction.
    """
    vectors = [[rng.randint(-1, 5) / 4 for _ in range(8)] for _ in ids]
    vectors[2:6] = [
        [0.0] * 8,
        vectors[0],
        [2 * component for component in vectors[0]],
        vectors[1],
    ]
    return list(zip(ids, vectors))


def _make_delivery_lines(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    """Generate edge-case CSV lines, plus ratings with earlier, equal or later timestamps than stored ones."""
    lines = [
        (file_name, line)
        for file_name, file_lines in EDGE_CASE_LINES.items()
        for line in file_lines
    ]
    for user_id, movie_id, _, timestamp in [row for row in ratings if None not in row][
        :150
    ]:
        seconds = _epoch_seconds(timestamp) + rng.choice([-5, 0, 0, 5])
        lines.append(
            ("ratings.csv", f"{user_id},{movie_id},{rng.randint(1, 10) / 2},{seconds}")
        )
    lines += [("movies.csv", f"{n % 5},Cut {n},Drama") for n in range(20)]
    return [
        (n, date(2024, rng.randint(1, 3), 28), *line) for n, line in enumerate(lines)
    ]
