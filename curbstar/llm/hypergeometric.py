"""Sample the number of rows each block sends to each shard, using only SQL functions.

The blocks are bisected recursively. At each split, the first half samples slots for its rows without
replacement from the shard slots allocated to both halves, and the second half gets the remainder.
The halves are then independent, so sampling can be distributed across the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstar.llm.frames import uniform

# By Hoeffding's bound, a count deviates from its mean by more than this factor times sqrt(draws)
# with probability below 1e-21, which is less than double-precision machine epsilon.
_SEARCH_RADIUS_FACTOR = 5

_LEVELS_PER_STAGE = 8


def communication_matrix(block_sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """Return each block's row counts per shard in the ``places`` column.

    ``block_sizes`` is a bounded table of ``block`` and ``count``. The matrix has the same
    distribution as one produced by a uniform shuffle into shards of near-equal size.
    """
    root = block_sizes.agg(
        F.sort_array(F.collect_list(F.struct("block", "count"))).alias("blocks"),
        F.sum("count").alias("rows"),
    )
    shard_sizes_sql = (
        f"transform(sequence({shards - 1}, 0), later -> (rows + later) div {shards})"
    )
    groups = root.select("blocks", F.expr(shard_sizes_sql).alias("places")).filter(
        F.size("blocks") > 0
    )
    for level in range((block_sizes.count() - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            groups = groups.repartition(
                groups.sparkSession.sparkContext.defaultParallelism
            )
        groups = _bisect_groups(
            groups, F.xxhash64(F.lit(f"matrix {seed} {level}"), F.col("blocks")[0])
        )
    return groups.select(F.col("blocks")[0]["block"].alias("block"), "places")


def sample_multivariate_hypergeometric(
    capacities: Column, draws: Column, seed: Column
) -> Column:
    """Sample ``draws`` items without replacement; return the count per entry of ``capacities``."""

    def make_state(
        remaining_draws: Column, remaining_capacity: Column, drawn: Column
    ) -> Column:
        return F.struct(
            remaining_draws.alias("wanted"),
            remaining_capacity.alias("left"),
            drawn.alias("drawn"),
        )

    def sample_shard(acc: Column, capacity: Column) -> Column:
        def update_state(successes: Column) -> Column:
            return make_state(
                acc.wanted - successes,
                acc.left - capacity,
                F.array_append(acc.drawn, successes),
            )

        successes = _sample_hypergeometric(
            capacity,
            acc.left - capacity,
            acc.wanted,
            F.xxhash64(seed, F.size(acc.drawn)),
        )
        return F.transform(F.array(successes), update_state)[0]

    initial_state = make_state(
        draws, _array_sum(capacities), F.array().cast("array<long>")
    )
    return F.aggregate(capacities, initial_state, sample_shard).drawn


def _bisect_groups(groups: DataFrame, seed: Column) -> DataFrame:
    midpoint = F.ceil(F.size("blocks") / 2).cast("int")
    left = F.slice("blocks", 1, midpoint)
    right = F.slice("blocks", midpoint + 1, midpoint)
    remaining = F.zip_with("places", "drawn", lambda capacity, drawn: capacity - drawn)
    halves = F.array(
        F.struct(left.alias("blocks"), F.col("drawn").alias("places")),
        F.struct(right.alias("blocks"), remaining.alias("places")),
    )
    drawn = sample_multivariate_hypergeometric(
        F.col("places"), _array_sum(left["count"]), seed
    )
    return (
        groups.withColumn("drawn", drawn)
        .select(F.inline(halves))
        .filter(F.size("blocks") > 0)
    )


def _sample_hypergeometric(
    good: Column, bad: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes using the Gumbel-max trick.

    Picks the count with the highest log-probability plus Gumbel noise. This needs only the ratios
    of consecutive probabilities, so no factorials are computed.
    """
    mean = good / F.greatest(good + bad, F.lit(1)) * draws
    radius = _SEARCH_RADIUS_FACTOR * F.sqrt(F.least(good, draws))
    lower = F.greatest(F.lit(0), draws - bad, F.floor(mean - radius))
    upper = F.least(good, draws, F.ceil(mean + radius))

    def make_state(log_prob: Column, successes: Column, best: Column) -> Column:
        perturbed = log_prob - F.log(-F.log(uniform(seed, successes)))
        best = F.greatest(
            best, F.struct(perturbed.alias("noisy"), successes.alias("hits"))
        )
        ratio = (
            (good - successes)
            / (successes + 1)
            * (draws - successes)
            / (bad - draws + successes + 1)
        )
        return F.struct(
            (log_prob + F.log(ratio)).alias("log_chance"), best.alias("best")
        )

    counts = F.slice(F.sequence(lower, upper), 2, (upper - lower).cast("int"))
    initial_state = make_state(F.lit(0.0), lower, F.lit(None))
    return F.aggregate(
        counts, initial_state, lambda acc, n: make_state(acc.log_chance, n, acc.best)
    ).best.hits


def _array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)
