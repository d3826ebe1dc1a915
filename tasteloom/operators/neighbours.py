"""Each user's nearly closest other users by cosine, without comparing all pairs.

The users' directions are always cut into regions by k-medians, and regions are cut again until none
is crowded, so the tree is a few levels deep for any number of users. Every user is a member of one
region. They search it, and also each region whose border is near enough to hide a neighbour.

Every cut multiplies the regions that a user searches. So rows are shuffled only until a region fits
a task, which makes the last cuts and returns one list per seeker, however many parts they searched.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tasteloom.functions.arrays import as_matrix, as_vectors, list_owners, whole_groups
from tasteloom.functions.selection import Picks, ScoreChunks, best_entries, score_chunks
from tasteloom.operators.joins import lookup
from tasteloom.operators.ordering import top_per_key
from tasteloom.operators.similarity import COSINE_DECIMALS, directions
from tasteloom.operators.tiles import Kernel, Vectors, apply_in_tiles, every_slot, slot
from tasteloom.session import task_count
from tasteloom.sources.storage import materialize, release, spool

# Regions are meant to hold this many members, and are cut again at this many times as much.
REGION_SIZE = 2000
CROWDING_FACTOR = 4

# How many parts a cut aims at.
FEWEST_BRANCHES = 16
MOST_BRANCHES = 256

# No task gets many more of a region's rows than this at a time.
ROWS_PER_SLICE = 400_000

# A task compares all pairs of a part that is still crowded after this many cuts.
MOST_CUTS = 16

# The distances from this many points to all centres stay in the processor's cache.
POINTS_PER_CHUNK = 512

# Directions that differ by less than this count as one.
SAME_DIRECTION = 1e-9

POINT_SCHEMA = (
    "user_id BIGINT, features ARRAY<DOUBLE>, is_member BOOLEAN, region BIGINT"
)
PULL_SCHEMA = "branch BIGINT, size BIGINT, nearness DOUBLE, pull ARRAY<DOUBLE>"
FOUND_SCHEMA = "user_id BIGINT, ids ARRAY<BIGINT>, cosines ARRAY<DOUBLE>"
LIST_SCHEMA = "user_id BIGINT, place INT, similar_user_id BIGINT, similarity DOUBLE"


def nearest_users(
    users: DataFrame,
    rank: int,
    count: int,
    reach: float = 0.5,
    region_size: int = REGION_SIZE,
) -> DataFrame:
    """The (user_id, place, similar_user_id, similarity) lists. Every similarity is exact.

    A user searches across a border that lies within `reach` times the estimated distance of
    their last neighbour. A greater reach finds more of the true neighbours and costs more.
    """
    region_size = max(region_size, CROWDING_FACTOR * (count + 1))
    sized = assign_regions(users, rank, count, reach, region_size, uncut=ROWS_PER_SLICE)
    search = partial(_search, count=count, reach=reach, region_size=region_size)
    row_count = sized.count()
    found = _search_regions(sized, rank, search, row_count)
    return (
        found.repartition(task_count(users.sparkSession, row_count), "user_id")
        .sortWithinPartitions("user_id")
        .mapInArrow(partial(_pooled_lists, count=count), LIST_SCHEMA)
    )


def assign_regions(
    users: DataFrame,
    rank: int,
    count: int,
    reach: float,
    region_size: int,
    uncut: int = 0,
) -> DataFrame:
    """Grow the tree. Returns the members and seekers of each region, with the region's size.

    Below the root, a region of up to `uncut` members is left whole even if it is crowded.
    """
    points = _points(directions(users, rank), count)
    region_size = max(region_size, CROWDING_FACTOR * (count + 1))
    for level in itertools.count():
        sizes = _region_sizes(points)
        sized = lookup(points, sizes, "region")
        is_crowded = col("members") > (
            max(CROWDING_FACTOR * region_size, uncut) if level else 0
        )
        if sizes.filter(is_crowded).isEmpty():
            return sized
        crowded = sized.filter(is_crowded)
        centres = _centres(crowded.filter("is_member"), level, rank, count, region_size)
        route = partial(_route, count=count, reach=reach)
        routed = _with_centres(crowded, centres, level, rank, route, POINT_SCHEMA)
        settled = sized.filter(~is_crowded).select(*points.columns)
        previous = points
        points = spool(routed.unionByName(settled))
        release(previous, sizes)


def _points(users: DataFrame, count: int) -> DataFrame:
    """Every user once as a seeker, and once as a member who can be found.

    Of the users who share a direction only the first `count` + 1 can reach anybody's list, so
    only they become members, and a million copies of one vector crowd no region.
    """
    rounded = transform(
        "features", lambda entry: (entry / SAME_DIRECTION).cast("bigint")
    )
    root = lit(0).cast("bigint").alias("region")
    keyed = spool(
        users.select("user_id", "features", root, xxhash64(rounded).alias("direction"))
    )
    firsts = top_per_key(keyed.drop("features"), "direction", ["user_id"], count + 1)
    full = firsts.filter(col("place") > count).selectExpr(
        "direction", "user_id AS last_member"
    )
    roles = when(col("user_id") > col("last_member"), lit([False]))
    is_member = explode(roles.otherwise(lit([False, True]))).alias("is_member")
    marked = lookup(keyed, materialize(full), "direction", "left")
    return marked.select("user_id", "features", is_member, "region")


def _region_sizes(points: DataFrame) -> DataFrame:
    """Each region's members, and the number of slices that its points need to be cut into."""
    return materialize(
        points.groupBy("region").agg(
            count_if("is_member").alias("members"),
            ceil(F.count("*") / ROWS_PER_SLICE).alias("slices"),
        )
    )


def _centres(
    members: DataFrame, level: int, rank: int, count: int, region_size: int
) -> DataFrame:
    """The (region, slices, branch, features) centres of each region, placed by all its members.

    Members are dealt into branches by hash, and each branch starts at its first. A Weiszfeld step
    then moves each centre towards the median of the members nearest to it. Means would not do: a
    few stray points pull them all out of a tight crowd, and it stays whole. Centres that are left
    with too few members to fill a list are dropped.
    """
    wanted = greatest(ceil(col("members") / region_size), lit(FEWEST_BRANCHES))
    draw = xxhash64(lit(level), "user_id")
    branch = xxhash64("region", pmod(draw, F.least(wanted, lit(MOST_BRANCHES))))
    starts = members.groupBy("region", "slices", branch.alias("branch"))
    starts = materialize(starts.agg(min_by("features", draw).alias("features")))

    def pulled(centres: DataFrame) -> DataFrame:
        # Decimal sums do not depend on the order in which the tiles arrive.
        total = "double(sum(cast({} AS DECIMAL(38, 12))))".format
        steps = (
            f"{total(f'pull[{i}]')} / nullif({total('nearness')}, 0)"
            for i in range(rank)
        )
        parts = _with_centres(
            members, centres, level, rank, _pull, PULL_SCHEMA
        ).groupBy("branch")
        sums = parts.agg(
            F.sum("size").alias("size"), array(*map(expr, steps)).alias("step")
        )
        return materialize(centres.join(sums, "branch"))

    moved = zip_with("features", "step", lambda entry, step: entry + zeroifnull(step))
    counted = pulled(
        pulled(starts).withColumn("features", moved).select(*starts.columns)
    )
    ranked = top_per_key(counted, "region", [desc("size"), "branch"], MOST_BRANCHES)
    return ranked.filter((col("size") > count) | (col("place") == 1)).select(
        *starts.columns
    )


def _with_centres(
    points: DataFrame,
    centres: DataFrame,
    level: int,
    rank: int,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Run a kernel on each slice of a region's points and the region's centres.

    The root has at most `MOST_BRANCHES` centres, so they go to the points, which stay in place.
    """
    if not level:
        block = Vectors.of(centres.toArrow(), "branch", rank)
        return points.mapInArrow(lambda batches: kernel(batches, block), schema)
    return apply_in_tiles(
        points.withColumn("slice", slot("user_id", col("slices"))),
        centres.withColumn("slice", every_slot(col("slices"))),
        ["region", "slice"],
        "branch",
        rank,
        _in_order(kernel),
        schema,
    )


def _in_order(kernel: Kernel) -> Kernel:
    """Give a kernel its tile in order of id, so that even its rounding is always the same."""

    def run(
        batches: Iterable[pa.RecordBatch], block: Vectors
    ) -> Iterator[pa.RecordBatch]:
        order = [("user_id", "ascending"), ("is_member", "ascending")]
        rows = pa.Table.from_batches(batches).sort_by(order)
        return kernel(rows.combine_chunks().to_batches(), block)

    return run


def _search_regions(
    sized: DataFrame, rank: int, search: Kernel, row_count: int
) -> DataFrame:
    """Let seekers meet all members of their regions. One that is still large is cut both ways."""
    slices = col("slices")
    shards = ceil(col("members") / ROWS_PER_SLICE)
    seekers = sized.filter(~col("is_member")).withColumn("shard", every_slot(shards))
    members = sized.filter(col("is_member")).withColumn("slice", every_slot(slices))
    tile = ["region", "slice", "shard"]
    return apply_in_tiles(
        seekers.withColumn("slice", slot("user_id", slices)).drop("members", "slices"),
        members.withColumn("shard", slot("user_id", shards)).drop("members", "slices"),
        tile,
        "user_id",
        rank,
        _in_order(search),
        FOUND_SCHEMA,
        row_count,
    )


def _pull(
    batches: Iterable[pa.RecordBatch], centres: Vectors
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nearness, pull = _pulls(
            as_matrix(batch["features"], centres.rank), centres.matrix
        )
        columns = [centres.ids, sizes, nearness, as_vectors(pull)]
        yield pa.record_batch(columns, names=["branch", "size", "nearness", "pull"])


def _route(
    batches: Iterable[pa.RecordBatch], centres: Vectors, count: int, reach: float
) -> Iterator[pa.RecordBatch]:
    """Send every point to its nearest centre, and seekers also across each border within reach."""
    for batch in batches:
        points = as_matrix(batch["features"], centres.rank)
        reaches = reach * ~batch["is_member"].to_numpy(zero_copy_only=False)
        share = count / batch["members"][0].as_py()
        rows, branches = _visits(points, centres.matrix, reaches, share)
        moved = batch.select(["user_id", "features", "is_member"]).take(rows)
        yield moved.append_column("region", centres.ids[branches])


def _search(
    batches: Iterable[pa.RecordBatch],
    members: Vectors,
    count: int,
    reach: float,
    region_size: int,
) -> Iterator[pa.RecordBatch]:
    """Each seeker's nearest members, over all the parts of the region that they search."""
    for batch in batches:
        seekers = batch["user_id"].to_numpy()
        points = as_matrix(batch["features"], members.rank)
        ids = np.zeros((len(seekers), count), np.int64)
        cosines = np.full(ids.shape, -np.inf)
        for rows, columns in _parts(points, members.matrix, count, reach, region_size):
            asking = seekers[rows]
            present = members.ids[columns]
            at_home = np.flatnonzero(np.isin(asking, present))
            themselves = at_home, present.searchsorted(asking[at_home])
            chunks = score_chunks(points[rows], members.matrix[columns])
            picks = best_entries(chunks, count, themselves)
            _merge(
                ids,
                cosines,
                Picks(rows[picks.rows], present[picks.columns], picks.scores),
            )
        is_filled = cosines > -np.inf
        offsets = np.append(0, is_filled.sum(axis=1).cumsum())
        lists = (
            pa.ListArray.from_arrays(offsets, side[is_filled])
            for side in (ids, cosines)
        )
        yield pa.record_batch([seekers, *lists], names=["user_id", "ids", "cosines"])


def _pooled_lists(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """The best of each user's lists from all regions, as one row per place."""
    for batch in whole_groups(batches, "user_id"):
        users, starts, owners = np.unique(
            batch["user_id"], return_index=True, return_inverse=True
        )
        lists = list_owners(batch["ids"])
        entries = (batch[name].flatten().to_numpy() for name in ("ids", "cosines"))
        found = Picks(owners[lists], *entries)
        turns = lists - starts[found.rows]
        ids = np.zeros((len(users), count), np.int64)
        cosines = np.full(ids.shape, -np.inf)
        for turn in np.flatnonzero(np.bincount(turns)):
            _merge(ids, cosines, found.take(turns == turn))
        rows, places = filled = np.nonzero(cosines > -np.inf)
        columns = [
            users[rows],
            places.astype(np.int32) + 1,
            ids[filled],
            cosines[filled],
        ]
        yield pa.record_batch(
            columns, names=["user_id", "place", "similar_user_id", "similarity"]
        )


def _merge(ids: np.ndarray, cosines: np.ndarray, found: Picks) -> None:
    """Let (seeker's row, member's id, cosine) entries, ordered by row, enter the lists so far."""
    floors = cosines[found.rows, -1].round(COSINE_DECIMALS)
    found = found.take(found.scores.round(COSINE_DECIMALS) >= floors)
    rows, starts, owners = np.unique(found.rows, return_index=True, return_inverse=True)
    count = ids.shape[1]
    both_ids = np.pad(ids[rows], ((0, 0), (0, count)))
    both = np.pad(cosines[rows], ((0, 0), (0, count)), constant_values=-np.inf)
    places = count + np.arange(len(owners)) - starts[owners]
    both_ids[owners, places], both[owners, places] = found.columns, found.scores
    best = np.lexsort((both_ids, -both.round(COSINE_DECIMALS)))[:, :count]
    ids[rows], cosines[rows] = (
        np.take_along_axis(side, best, 1) for side in (both_ids, both)
    )


def _parts(
    seekers: np.ndarray, members: np.ndarray, count: int, reach: float, region_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a region until no part is crowded. Yields the rows of each part's seekers and members."""
    draws = np.random.default_rng(0)
    waiting = [(np.arange(len(seekers)), np.arange(len(members)), 0)]
    while waiting:
        rows, columns, cuts = waiting.pop()
        if len(columns) <= CROWDING_FACTOR * region_size or cuts == MOST_CUTS:
            yield rows, columns
            continue
        crowd = members[columns]
        wanted = min(
            max(math.ceil(len(crowd) / region_size), FEWEST_BRANCHES), MOST_BRANCHES
        )
        centres = _medians(crowd, draws.choice(crowd, wanted), count)
        homes, reaches = _homes(crowd, centres), np.full(len(rows), reach)
        visitors, branches = _visits(
            seekers[rows], centres, reaches, count / len(crowd)
        )
        waiting += [
            (rows[visitors[branches == branch]], columns[homes == branch], cuts + 1)
            for branch in np.intersect1d(branches, homes)
        ]


def _medians(points: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """What `_centres` does from its starts on, for the points of one task."""
    _, nearness, pull = _pulls(points, starts)
    centres = starts + pull / np.where(nearness > 0, nearness, 1)[:, None]
    sizes = np.bincount(_homes(points, centres), minlength=len(centres))
    return centres[(sizes > count) | (sizes == sizes.max())]


def _pulls(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per centre: its nearest points, their sum of 1 / distance, and their sum of directions."""
    home = _homes(points, centres)
    offsets = points - centres[home]
    distances = np.linalg.norm(offsets, axis=1)
    nearness = (distances > SAME_DIRECTION) / np.maximum(distances, SAME_DIRECTION)
    per_centre = partial(np.bincount, home, minlength=len(centres))
    pull = np.column_stack([per_centre(entries * nearness) for entries in offsets.T])
    return per_centre(), per_centre(nearness), pull


def _homes(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = _squared_distances(points, centres)
    return np.concatenate([squares.argmin(axis=1) for _, squares in chunks])


def _visits(
    points: np.ndarray, centres: np.ndarray, reaches: np.ndarray, share: float
) -> tuple[np.ndarray, np.ndarray]:
    """The (point, centre) pairs within reach, if a list holds this `share` of all the members."""
    spacing = np.sqrt(
        np.vstack([squares for _, squares in _squared_distances(centres, centres)])
    )
    # A list fills part of a branch, whose radius is about the way to its centre.
    shrinking = math.pow(share * len(centres), 1 / centres.shape[1])
    pairs = []
    for start, squares in _squared_distances(points, centres):
        home = squares.argmin(axis=1)
        least = squares.min(axis=1, keepdims=True)
        within = reaches[start : start + len(home), None] * np.sqrt(least) * shrinking
        # The border with another centre lies (its square - least) / (2 * spacing) away.
        visits = squares - least < 2 * within * spacing[home]
        visits[np.arange(len(home)), home] = True
        pairs.append(np.flatnonzero(visits) + start * len(centres))
    return np.divmod(np.concatenate(pairs), len(centres))


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> ScoreChunks:
    """Measured from the middle of the centres, which keeps a tight region's digits."""
    middle = np.median(centres, axis=0)
    centres = centres - middle
    doubled = -2 * centres.T
    lengths = np.square(centres).sum(axis=1)
    for start in range(0, len(points), POINTS_PER_CHUNK):
        chunk = points[start : start + POINTS_PER_CHUNK] - middle
        squares = chunk @ doubled
        squares += lengths
        squares += np.square(chunk).sum(axis=1, keepdims=True)
        yield start, squares.clip(min=0, out=squares)
