"""Skew-aware joins between a large fact table and a lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tasteloom.functions.names import quoted_columns
from tasteloom.operators.skew import find_hot_keys, profile_keys
from tasteloom.session import broadcast_limit
from tasteloom.sources.storage import spool

ROW_OVERHEAD_BYTES = 16
KEY_ROW_BYTES = ROW_OVERHEAD_BYTES + 8

# Salt buckets per key in streaming joins. A stream cannot be profiled, so every key is salted.
prefilter_by_keys = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a table of numbers, strings and numeric arrays fits the broadcast limit.

    The scan is skipped if the file-based size estimate already exceeds the limit.
    """
    limit = broadcast_limit(df.sparkSession)
    if _estimate_scan_bytes(df) > limit:
        return False
    size_exprs = map(
        _value_bytes_sql, quoted_columns(df), (field.dataType for field in df.schema)
    )
    (total_bytes,) = df.selectExpr(
        f"sum({ROW_OVERHEAD_BYTES} + {' + '.join(size_exprs)})"
    ).first()
    return (total_bytes or 0) <= limit


def narrowed(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter `df` with a semi join if `keys` can be broadcast, to avoid shuffling all of it."""
    can_broadcast = fits_broadcast(keys)
    return df.join(broadcast(keys), keys.columns, "left_semi") if can_broadcast else df


class LookupTable:
    """A lookup table that is sized once and reused in skew-aware joins to any fact table.

    A small table is broadcast. Otherwise each hot key is salted in proportion to its share of the
    load. The load is the key's number of fact rows, unless `load_col` names a lookup column that
    holds the number of fact rows each row matches.

    Sizing may scan the table, so materialize it first if it is expensive to compute.
    """

    def __init__(self, lookup_df: DataFrame, key: str, load_col: str | None = None):
        self._table = lookup_df
        self._key = key
        self._load = load_col
        self._is_small = fits_broadcast(lookup_df)

    def join(
        self, facts: DataFrame, how: str = "inner", costly_facts: bool = False
    ) -> DataFrame:
        """Join `facts` to the lookup table with an inner, left, semi or anti join.

        Planning a shuffle join scans the fact keys once; set `costly_facts` to materialize the
        facts and avoid recomputation. Only a small fact table is rescanned to prefilter the lookup.
        """
        lookup_df, key, load_col = self._table, self._key, self._load
        if self._is_small:
            return facts.join(broadcast(lookup_df), key, how)
        if facts.isStreaming:
            sides = (
                side.withColumn("_pieces", lit(prefilter_by_keys))
                for side in (facts, lookup_df)
            )
            return _join_on_salt(*sides, key, how)
        if costly_facts:
            facts = spool(facts)
        hot_keys, row_count = profile_keys(
            lookup_df if load_col else facts, key, load_col
        )
        if row_count * KEY_ROW_BYTES <= broadcast_limit(facts.sparkSession):
            lookup_df = narrowed(lookup_df, facts.select(key))
        return _join_with_hot_keys(facts, lookup_df, key, how, hot_keys)


def lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    load_col: str | None = None,
    costly_facts: bool = False,
) -> DataFrame:
    """Join `facts` to a single-use `LookupTable`."""
    return LookupTable(lookup_df, key, load_col).join(facts, how, costly_facts)


def salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Like `lookup_join`, but skip the broadcast check for a table that grows with the facts.

    If given, `probe` is used to detect hot keys. It has the facts' keys but is cheaper to scan.
    """
    return _join_with_hot_keys(
        facts,
        lookup_df,
        key,
        how,
        find_hot_keys(facts if probe is None else probe, key),
    )


def _join_with_hot_keys(
    facts: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    def with_salt_count(df: DataFrame) -> DataFrame:
        is_hot = col(key).eqNullSafe(col("_hot"))
        joined = df.join(hot_keys.withColumnRenamed(key, "_hot"), is_hot, "left")
        return joined.drop("_hot").withColumn("_pieces", coalesce("_pieces", lit(1)))

    if hot_keys is None:
        return facts.join(lookup_df, key, how)
    return _join_on_salt(with_salt_count(facts), with_salt_count(lookup_df), key, how)


def _join_on_salt(
    facts: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Hash facts into `_pieces` salt buckets per key, replicate lookup rows to each, and join."""
    typed_columns = zip(quoted_columns(facts), facts.dtypes)
    hashable_columns = (
        name for name, (_, dtype) in typed_columns if "map<" not in dtype
    )
    # The source partition id distinguishes duplicate rows and is stable across task retries.
    fact_salt = pmod(xxhash64(*hashable_columns, spark_partition_id()), "_pieces")
    all_salts = explode(sequence(lit(0).cast("bigint"), col("_pieces") - 1))
    left = facts.withColumn("_salt", fact_salt).drop("_pieces")
    right = lookup_df.withColumn("_salt", all_salts).drop("_pieces")
    return left.join(right, [key, "_salt"], how).drop("_salt")


def _estimate_scan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a file scan or a projection of one, otherwise 0."""
    plan = df._jdf.queryExecution().optimizedPlan()
    source = plan.child() if plan.nodeName() == "Project" else plan
    return (
        int(str(plan.stats().sizeInBytes()))
        if source.nodeName() == "LogicalRelation"
        else 0
    )


def _value_bytes_sql(name: str, kind: DataType) -> str:
    if isinstance(kind, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({name}), 0)"
    if isinstance(kind, ArrayType):
        slots = (
            len(kind.elementType) + 2 if isinstance(kind.elementType, StructType) else 1
        )
        return f"24 + {8 * slots} * coalesce(array_size({name}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            ["16", *(_value_bytes_sql(f"{name}.`{f.name}`", f.dataType) for f in kind)]
        )
    return "8"
