"""Derive user traits and blend them into the user factor vectors.

Traits are rows of (user_id, trait), such as "age:25-34" or "country:NZ". Vectors of users with
few ratings shrink towards the mean of the users who share their traits; vectors of users with
many ratings are largely unchanged.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    hour,
    isnull,
    lit,
    lower,
    min_by,
    nullif,
    size,
    struct,
    transform,
    trim,
    when,
    year,
)

from tasteloom.model import FactorModel
from tasteloom.operators.catalogue import movie_genres
from tasteloom.operators.joins import lookup_join
from tasteloom.operators.matrix import PAIR_KEYS, by_user
from tasteloom.operators.skew import repartition_by_key
from tasteloom.sources.storage import materialize, spool

# Total weight of the peer vectors, as an equivalent number of the user's own ratings.
PEER_WEIGHT = 8.0

# Estimated number of traits per user. Only used to choose the partition count.
TRAITS_PER_USER = 10

PARTS_OF_DAY = ["night", "morning", "afternoon", "evening"]


def derive_viewing_traits(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Derive behavioural traits from each user's ratings.

    The traits are the user's favourite genre, their rounded mean rating, the year of their first
    rating and the part of the day (UTC) in which they rate most often.
    """
    total_stars = F.sum("stars").alias("stars")
    day_part = col("part")

    def pre_aggregate(hot_key_rows: DataFrame) -> DataFrame:
        return hot_key_rows.groupBy(*PAIR_KEYS, "year", "part").agg(
            F.sum("rows").alias("rows"), total_stars
        )

    valid_ratings = ratings.dropna(subset=[*PAIR_KEYS, "rating"]).select(
        *PAIR_KEYS,
        year("rated_at").alias("year"),
        floor(hour("rated_at") / 6).alias("part"),
        lit(1).alias("rows"),
        col("rating").alias("stars"),
    )
    # Repartition by user before the genre join fans out, so the aggregations need no extra shuffle.
    partitioned = repartition_by_key(valid_ratings, "user_id", pre_aggregate).rows
    count_exprs = (
        when(day_part == i, col("rows")).otherwise(0) for i in range(len(PARTS_OF_DAY))
    )
    day_part_counts = array(*map(F.sum, count_exprs))
    peak_day_part = lit(PARTS_OF_DAY)[
        array_position(day_part_counts, array_max(day_part_counts)) - 1
    ]
    activity_traits = partitioned.groupBy("user_id").agg(
        array(
            _format_trait("stars", floor(F.sum("stars") / F.sum("rows") + 0.5)),
            _format_trait("since", F.min("year")),
            _format_trait("time", when(count(day_part) > 0, peak_day_part)),
        ).alias("traits")
    )
    genre_traits = (
        lookup_join(
            partitioned.select(*PAIR_KEYS, "stars"), movie_genres(movies), "movie_id"
        )
        .groupBy("user_id", "genre")
        .agg(total_stars)
        .groupBy("user_id")
        .agg(
            _format_trait(
                "genre", min_by("genre", struct(-col("stars"), "genre"))
            ).alias("trait")
        )
    )
    exploded_traits = activity_traits.select(
        "user_id", explode("traits").alias("trait")
    )
    return exploded_traits.dropna().unionByName(genre_traits)


def extract_profile_traits(profiles: DataFrame) -> DataFrame:
    """Extract traits from user profiles, trimming and lowercasing the values."""

    def normalize_trait(name: str, value: Column) -> Column:
        return _format_trait(name, nullif(lower(trim(value)), lit("")))

    demographics = array(
        *(
            normalize_trait(name, col(name))
            for name in ("age_band", "country", "occupation")
        )
    )
    likes = transform(
        coalesce("liked_genres", array()), lambda genre: normalize_trait("likes", genre)
    )
    traits = array_compact(array_union(demographics, likes))
    return profiles.select("user_id", explode(traits).alias("trait"))


def blend_with_peers(
    model: FactorModel,
    traits: DataFrame,
    rating_counts: DataFrame,
    peer_weight: float = PEER_WEIGHT,
) -> FactorModel:
    """Return a model with each user's vector blended with the mean vectors of their traits.

    `rating_counts` holds each user's `rating_rows`. A user with traits but no vector gets the
    mean of the trait vectors, and a user without traits keeps their own vector.
    """

    def weighted_mean(weight_expr: str) -> Column:
        components = (
            f"sum(features[{i}] * {weight_expr}) / sum({weight_expr})"
            for i in range(model.rank)
        )
        return expr(f"array({', '.join(components)})").alias("features")

    partition_by_user = partial(
        by_user, row_count=TRAITS_PER_USER * model.users.count()
    )

    # Each user has few traits, but traits are skewed: one may be shared by most users.
    trait_set = collect_set("trait").alias("traits")
    traits_by_user = (
        partition_by_user(traits.dropna()).groupBy("user_id").agg(trait_set)
    )
    factors = partition_by_user(model.users.select("user_id", "features")).join(
        partition_by_user(rating_counts), "user_id"
    )
    users = spool(factors.join(traits_by_user, "user_id", "full"))
    user_traits = users.withColumn("trait", explode("traits"))
    trait_means = materialize(
        user_traits.dropna(subset="features").groupBy("trait").agg(weighted_mean("1"))
    )

    # A null trait marks the user's own vector, so all of a user's rows stay in one partition.
    is_own_vector = isnull("trait")
    trait_weight = peer_weight / size("traits")
    traits_with_null = array_append(
        coalesce("traits", array()), lit(None).cast("string")
    )
    exploded = partition_by_user(users).withColumn("trait", explode(traits_with_null))
    weights = exploded.select(
        "user_id",
        "trait",
        when(is_own_vector, col("rating_rows")).otherwise(trait_weight).alias("weight"),
        when(is_own_vector, col("features")).alias("own"),
    )
    contributions = lookup_join(weights, trait_means, "trait", "left").select(
        "user_id", "weight", coalesce("own", "features").alias("features")
    )
    blended = contributions.dropna().groupBy("user_id").agg(weighted_mean("weight"))
    return FactorModel(blended, model.movies, model.rank)


def _format_trait(name: str, value: Column) -> Column:
    return concat(lit(f"{name}:"), value.cast("string"))
