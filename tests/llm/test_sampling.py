import pytest
from pyspark.sql.functions import lit, xxhash64

from tasteloom.llm.sampling import sample_bottom_k
from tests.support import collect_rows


@pytest.mark.parametrize(
    ("total", "count"), [(0, 5), (3, 5), (110, 5), (111, 5), (200_000, 300)]
)
def test_sample_matches_order_by_limit(spark, total, count):
    df = spark.range(total, numPartitions=7)
    sort_key = xxhash64("id")
    expected = collect_rows(df.orderBy(sort_key).limit(count))
    assert collect_rows(sample_bottom_k(df, sort_key, count, total)) == expected


def test_sample_size_is_capped_with_duplicate_keys(spark):
    df = spark.range(90).select(lit(7).alias("id"))
    assert collect_rows(sample_bottom_k(df, xxhash64("id"), 5, 90)) == [(7,)] * 5
