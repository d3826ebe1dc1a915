"""Test CSV ingestion and batch upserts. The malformed lines are synthetic."""

from datetime import date, datetime

import pytest

from tasteloom.plans import ingestion, ingestion_sql
from tasteloom.sources.storage import HadoopFileSystem
from tasteloom.sources.stored import StoredTable
from tasteloom.streaming.ratings import stream_ingest_ratings
from tests.sample_data import write_tables
from tests.support import SimulatedCrash, assert_matches_sql, collect_rows, stop_at_call

SAMPLE_TIMESTAMP = datetime(2023, 11, 14, 22, 13, 20)

WELL_FORMED = {
    "ratings.csv": [
        (None, None, None, None),
        (None, None, None, None),
        (7, 11, 4.5, SAMPLE_TIMESTAMP),
        (7, 11, 3.0, None),
        (7, 11, -1.0, None),
        (7, -5, 2.5, datetime(1970, 1, 1, 0, 0, 1)),
        (-(2**63), 2**63 - 1, 1.0, datetime(2286, 11, 20, 17, 46, 39)),
        (3, 4, 5.0, datetime(1970, 1, 1, 0, 0, 6)),
        (1, None, 3.5, datetime(1970, 1, 1, 0, 0, 1)),
        (1, 2, None, datetime(1970, 1, 1, 0, 0, 1)),
    ],
    "movies.csv": [
        (-5, "Harbor, The (1995)", "Drama|Romance"),
        (101, 'Say "Bye", Again', "Comedy"),
        (102, "100% Wool (1988)", None),
        (104, None, None),
        (500, "First version", "Drama"),
        (500, "Second version", None),
        (501, 'so "odd" a title', '"A"|B'),
        (502, '"', "\\"),
        (503, " padded ", "back\\slash"),
        (None, "No id", "Drama"),
        (510, 'long, "quoted" ' * 1000, "Drama"),
    ],
    "links.csv": [
        (1, "0001234", 55),
        (1, "0001234", 55),
        (2, "tt,1", None),
        (None, None, None),
    ],
    "tags.csv": [
        (1, 2, 'quiet, "slow"', SAMPLE_TIMESTAMP),
        (1, 2, 'so "odd"', SAMPLE_TIMESTAMP),
        (1, 2, " ", None),
    ],
}

UPSERTS = [
    (ingestion.upsert_ratings, ingestion_sql.UPSERT_RATINGS, "rejected_rating_lines"),
    (
        ingestion.upsert_catalogue,
        ingestion_sql.UPSERT_CATALOGUE,
        "rejected_movie_lines",
    ),
]


@pytest.mark.parametrize(
    ("job", "sql", "quarantine"), UPSERTS, ids=["ratings", "catalogue"]
)
def test_upsert_handles_out_of_order_batches_crashes_and_replays(
    spark, odd, odd_dir, tmp_path, job, sql, quarantine
):
    sorted_lines = sorted(odd["delivery_lines"], key=lambda line: line[1])
    later_dir = write_tables(
        tmp_path / "later", odd | {"delivery_lines": sorted_lines[100:]}
    )
    earlier_dir = write_tables(
        tmp_path / "earlier", odd | {"delivery_lines": sorted_lines[:100]}
    )
    output_dir = f"{tmp_path}/out"

    job(spark, later_dir, output_dir=output_dir)
    with stop_at_call(HadoopFileSystem, "write_text", 2), pytest.raises(SimulatedCrash):
        job(spark, earlier_dir, output_dir=output_dir)
    assert_matches_sql(job(spark, earlier_dir, output_dir=output_dir), odd_dir, sql)

    quarantine_table = StoredTable(spark, f"{output_dir}/{quarantine}")
    before_replay = collect_rows(quarantine_table.read())
    assert_matches_sql(job(spark, odd_dir, output_dir=output_dir), odd_dir, sql)
    assert before_replay and sorted(collect_rows(quarantine_table.read())) == sorted(
        before_replay
    )
