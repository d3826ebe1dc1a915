"""Jobs that parse delivered CSV lines into typed tables and merge them into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tasteloom.operators import upserts
from tasteloom.operators.matrix import PAIR_KEYS
from tasteloom.sources import deliveries
from tasteloom.sources.csv_files import MOVIES_CSV, RATINGS_CSV, layout_named
from tasteloom.sources.storage import output_folder
from tasteloom.sources.stored import StoredTable, publish
from tasteloom.sources.tables import read_table


def load_delivered_csv(
    spark: SparkSession,
    delivery_dir: str,
    *,
    file_name: str = RATINGS_CSV.file_name,
    output_dir: str | None = None,
) -> DataFrame:
    """Load one kind of delivered CSV file into a typed table, and quarantine its malformed lines.

    `file_name` is ratings.csv, movies.csv, links.csv or tags.csv: a file in `delivery_dir`, or
    a directory of such files.
    """
    layout = layout_named(file_name)
    output_path = output_folder(spark, output_dir)
    parsed = deliveries.parse_lines(
        deliveries.read_lines(spark, delivery_dir, layout), layout
    )
    malformed = parsed.rejected.filter(parsed.rejected.line_text != layout.header)
    publish(malformed, f"{output_path}/{layout.table}_quarantine")
    return publish(
        parsed.accepted.select(*layout.schema.names), f"{output_path}/{layout.table}"
    )


def parse_rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line into a (user, movie, rating) training triple, flagging failures."""
    lines = deliveries.filter_lines_by_layout(
        read_table(spark, data_dir, "delivery_lines"), RATINGS_CSV
    )
    return deliveries.extract_rating_triples(lines)


def upsert_ratings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered ratings into a stored table of each user-movie pair's current rating.

    The table is initialized from `ratings` if it does not exist. Only changed rows are written,
    so the job is idempotent: it is safe to interrupt, rerun or replay a delivery.
    """
    output_path = output_folder(spark, output_dir)
    table = StoredTable(spark, f"{output_path}/current_ratings", PAIR_KEYS)
    if not table.exists():
        table.replace(upserts.current_ratings(read_table(spark, data_dir, "ratings")))
    parsed = deliveries.parse_rating_lines(
        read_table(spark, data_dir, "delivery_lines")
    )
    StoredTable(spark, f"{output_path}/rejected_rating_lines", ["line_id"]).upsert(
        parsed.rejected
    )
    table.upsert(upserts.rating_changes(table.read(), parsed.accepted))
    return table.read()


def upsert_catalogue(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly delivered movies and corrections into a stored copy of the catalogue.

    Each row records its source line, so an older delivery cannot overwrite a newer one.
    """
    output_path = output_folder(spark, output_dir)
    movies = read_table(spark, data_dir, "movies")
    table = StoredTable(spark, f"{output_path}/catalogue", ["movie_id"])
    if not table.exists():
        table.replace(upserts.current_catalogue(movies))
    lines = deliveries.filter_lines_by_layout(
        read_table(spark, data_dir, "delivery_lines"), MOVIES_CSV
    )
    parsed = deliveries.parse_lines(lines, MOVIES_CSV, required=["movie_id"])
    StoredTable(spark, f"{output_path}/rejected_movie_lines", ["line_id"]).upsert(
        parsed.rejected
    )
    table.upsert(upserts.catalogue_changes(table.read(), parsed.accepted))
    return upserts.catalogue_outcomes(table.read(), movies)
