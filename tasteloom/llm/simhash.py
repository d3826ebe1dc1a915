"""SimHash fingerprints (Charikar, 2002) and Hamming search with permuted tables (Manku, 2007).

Implemented entirely with built-in Spark functions.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    regexp_extract_all,
    shiftleft,
    struct,
    transform,
    xxhash64,
)

from tasteloom.functions.names import quoted_columns
from tasteloom.llm.expressions import WORD_PATTERN
from tasteloom.operators.joins import salted_join
from tasteloom.sources.storage import keeps_only_result, spool

BITS = 64
MAX_TERM_WEIGHT = 32
PART_SIZE = 512


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `keys` and the 64-bit SimHash `fingerprint` of each document's full `text`.

    A term is a lowercased word plus the next word, if any. For each bit, every occurrence adds or
    subtracts its weight according to its hash. The weight is the byte length, capped at
    `MAX_TERM_WEIGHT`, since short terms are the most common. A bit is set if its sum is positive,
    so ties, null texts and texts without words give 0.

    Rows with equal keys, including nulls, are aggregated into one row. Other columns are ignored.
    Weights are summed map-side, so terms are never shuffled.
    """
    key_cols = [f"key{i}" for i in range(len(keys))]
    words = regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    terms = (
        docs.select(*keys, words)
        .toDF(*key_cols, "words")
        .selectExpr(
            *key_cols,
            "inline_outer(arrays_zip(words, slice(words, 2, size(words)))) AS (a, b)",
        )
    )
    weight = f"least(coalesce(octet_length(a), 0) + coalesce(octet_length(b), 0), {MAX_TERM_WEIGHT})"
    weighted_hashes = terms.selectExpr(
        *key_cols, "xxhash64(a, b) AS h", f"{weight} AS w"
    )
    bit_sums = (expr(f"sum((h >> {bit} & 1) * w) AS for{bit}") for bit in range(BITS))
    totals = weighted_hashes.groupBy(*key_cols).agg(
        F.sum("w").alias("votes"), *bit_sums
    )
    fingerprint = aggregate(
        array(*(f"for{bit}" for bit in reversed(range(BITS)))),
        lit(0).cast("bigint"),
        lambda acc, bit_sum: shiftleft(acc, 1)
        + (2 * bit_sum > col("votes")).cast("int"),
    )
    return totals.select(*key_cols, fingerprint).toDF(*keys, "fingerprint")


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits, about 0.5 for unrelated texts."""
    return 1 - hamming_distance(left, right) / BITS


def as_hex(fingerprint: Column) -> Column:
    return lower(lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_near_pairs(
    prints: DataFrame, radius: int = 3, blocks: int = 6, part_size: int = PART_SIZE
) -> DataFrame:
    """Return one (doc_id, near_id, distance) per pair of distinct fingerprints within `radius` bits.

    `prints` has (doc_id, fingerprint); rows with a null in either are ignored. Each fingerprint is
    represented by its smallest ID, so duplicates are never expanded into pairs.
    """
    matches = _find_neighbours(_group_by_fingerprint(prints), radius, blocks, part_size)
    pairs = matches.select("own", explode("near").alias("near")).filter(
        "own.doc_id < near.doc_id"
    )
    distance = hamming_distance(col("own.fingerprint"), col("near.fingerprint"))
    return pairs.select(
        "own.doc_id", col("near.doc_id").alias("near_id"), distance.alias("distance")
    )


@keeps_only_result
def with_near_copies(
    prints: DataFrame, radius: int = 3, blocks: int = 6, part_size: int = PART_SIZE
) -> DataFrame:
    """Add statistics on near-duplicates within `radius` bits to each (doc_id, fingerprint) row.

    `n_near` counts the other matching rows, and `first_near_id` is the smallest ID among them and
    the row itself. Existing columns with these names are replaced. Rows with a null `doc_id` or
    `fingerprint` are never counted.
    """
    groups = _group_by_fingerprint(prints)
    matches = _find_neighbours(groups, radius, blocks, part_size)
    neighbours = matches.select("own.fingerprint", explode("near").alias("near"))
    summary = (
        neighbours.select("fingerprint", "near.doc_id", "near.copies")
        .union(groups)
        .groupBy("fingerprint")
        .agg(
            (F.sum("copies") - 1).alias("n_near"),
            F.min("doc_id").alias("first_near_id"),
        )
    )
    base_df = prints.drop("n_near", "first_near_id")
    joined = salted_join(base_df, summary, "fingerprint", "left")
    return joined.select(*quoted_columns(base_df), "n_near", "first_near_id")


def table_masks(radius: int, blocks: int) -> list[int]:
    """Return a bitmask of the leading blocks for each permuted table.

    Fingerprints within `radius` bits share at least `blocks - radius` blocks, so they match under
    at least one mask. More blocks mean more tables, but longer keys and therefore smaller buckets.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(f"blocks must exceed the radius and be at most {BITS}")
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, blocks)) for block in range(blocks)
    ]
    return [sum(subset) for subset in combinations(block_masks, blocks - radius)]


def _group_by_fingerprint(prints: DataFrame) -> DataFrame:
    grouped = prints.dropna(subset=["doc_id", "fingerprint"]).groupBy("fingerprint")
    return spool(
        grouped.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )


def _find_neighbours(
    groups: DataFrame, radius: int, blocks: int, part_size: int
) -> DataFrame:
    """Return (own, near) rows whose arrays together list each neighbour of a group exactly once.

    Each bucket is split into bounded-size sub-buckets, which are compared all against all. To
    avoid duplicates, a pair is emitted only for the first table in which it collides.
    """
    signed_masks = (
        mask - (mask >> (BITS - 1) << BITS) for mask in table_masks(radius, blocks)
    )
    masks = array(*(lit(mask).cast("bigint") for mask in signed_masks))
    bucket = xxhash64("table", col("own.fingerprint").bitwiseAND(col("mask")))
    entries = groups.select(
        struct("*").alias("own"), posexplode(masks).alias("table", "mask")
    )
    entries = entries.select(bucket.alias("bucket"), "table", "own")

    sizes = entries.groupBy("bucket").count().filter("count > 1")
    split_counts = spool(
        sizes.select("bucket", ceil(col("count") / part_size).alias("parts"))
    )
    sub_bucket_id = pmod(xxhash64("own.fingerprint"), col("parts")).alias("part")
    sub_buckets = spool(
        salted_join(entries, split_counts, "bucket")
        .groupBy("bucket", "table", "parts", sub_bucket_id)
        .agg(collect_list("own").alias("members"))
    )
    probes = sub_buckets.selectExpr(
        "bucket",
        "table",
        "members AS probes",
        "explode(sequence(0, parts - 1)) AS part",
    )

    def is_new_neighbour(candidate: Column) -> Column:
        diff_bits = col("own.fingerprint").bitwiseXOR(candidate["fingerprint"])
        first_table = (
            array_position(transform(masks, lambda m: m.bitwiseAND(diff_bits)), 0) - 1
        )
        return bit_count(diff_bits).between(1, radius) & (first_table == col("table"))

    candidates = probes.join(sub_buckets, ["bucket", "table", "part"]).withColumn(
        "own", explode("probes")
    )
    return candidates.select("own", F.filter("members", is_new_neighbour).alias("near"))
