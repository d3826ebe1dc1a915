"""Small corpora for the tests. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tasteloom.llm.tables import COLUMNS
from tasteloom.sources.storage import create_small_df
from tasteloom.sources.tables import table_path
from tests.support import collect_rows

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key size score threshold rejected place tile anchor digest position window turn words "
    "moments moment target secrets n_tokens pii_kinds fingerprint vector payload date cells a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  words",
    "\x00 é ß 😀 x",
    "x" * 70_000,
]


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(num_words))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0 and extra columns with conflicting names."""
    return make_df_with_conflicting_columns(
        spark, [(n, text, "en", "web", None) for n, text in enumerate(texts)]
    )


def make_df_with_conflicting_columns(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    df = create_small_df(spark, rows, schema)
    extra_columns = [
        lit("other").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return collect_rows(pa.table(connection.sql(sql)))
