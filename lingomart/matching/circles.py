"""Find communities and one-to-one pairings by grouping members by language pair.

A *circle* is the group for an unordered language pair: all members who are native in one language
and practise the other. A member's ``side`` is -1 or 1 depending on their native language, or 0 if
they qualify for both. Two members are candidates if and only if they are on opposite sides of some
circle, where 0 counts as either side.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lingomart.matching.pairs import as_seekers, get_current_members
from lingomart.operators.graphs import connected_components
from lingomart.operators.skew import join_lookup
from lingomart.sources.scratch import materialize

# Larger circles are split into hash buckets of about this many members for pairing.
PAIRING_BUCKET_SIZE = 200_000

_CIRCLE_KEY = ("low", "high")


def find_communities(dim: DataFrame) -> DataFrame:
    """Group members into the connected components of the candidate graph.

    A circle with at least one possible pair is internally connected, so it is enough to link
    circles that share a member. Each circle uses its minimum ``user_id`` as its node id.
    """
    members = materialize(get_current_members(dim), "members")
    memberships = _explode_memberships(members)
    circles = _get_pairable_circles(memberships).select(*_CIRCLE_KEY, "anchor")
    pairable = join_lookup(memberships, circles, _CIRCLE_KEY, spread_by="user_id")
    edges = pairable.withColumn(
        "node", F.min("anchor").over(Window.partitionBy("user_id"))
    )
    roots = connected_components(edges.select("node", "anchor"))

    member_nodes = pairable.groupBy("user_id").agg(F.min("anchor").alias("node"))
    nodes = (
        member_nodes.groupBy("node")
        .count()
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    sizes = nodes.groupBy("root").agg(F.sum("count").alias("size"))
    labels = nodes.join(sizes, "root").select("node", "root", "size")
    labelled = join_lookup(member_nodes, labels, ["node"], spread_by="user_id")
    return members.join(labelled, "user_id", "left").select(
        "user_id",
        F.coalesce("root", "user_id").alias("community_id"),
        F.coalesce("size", F.lit(1)).alias("community_size"),
    )


def pair_one_to_one(dim: DataFrame, table_size: int = PAIRING_BUCKET_SIZE) -> DataFrame:
    """Compute a maximal matching: at most one partner each, and no two candidates both unpaired.

    In each iteration, every circle proposes as many disjoint pairs as it can, and a proposal is
    accepted if both members rank it first. Paired members are removed, along with circles that
    have no possible pair left. Most drop out in the first iteration. The result is deterministic.
    """
    members = get_current_members(dim)
    unmatched = materialize(_explode_memberships(members), "seats")
    membership_columns = unmatched.columns
    matched_dfs = []
    for iteration in count():
        circles = _get_pairable_circles(unmatched).select(*_CIRCLE_KEY, "n_seated")
        pairable = join_lookup(unmatched, circles, _CIRCLE_KEY, spread_by="user_id")
        mutual_pairs = _select_mutual_pairs(
            _propose_pairs(pairable, iteration, table_size)
        )
        assignments = materialize(
            pairable.join(mutual_pairs, "user_id", "left"), "pairs"
        )
        matched_dfs.append(assignments.filter(F.col("partner_id").isNotNull()))
        unmatched = assignments.filter(F.col("partner_id").isNull()).select(
            *membership_columns
        )
        if _get_pairable_circles(unmatched).isEmpty():
            break
    pairs = (
        reduce(DataFrame.union, matched_dfs).select("user_id", "partner_id").distinct()
    )
    return members.select("user_id").join(pairs, "user_id", "left")


def _explode_memberships(members: DataFrame) -> DataFrame:
    """Return one row per member and circle. ``side`` is -1, 1, or 0 for either side."""
    native = F.col("native")
    practised = F.col("practised")
    either_side = F.array_contains("natives", practised) & F.array_contains(
        "practises", native
    )
    return (
        as_seekers(members)
        .filter(~either_side | (native <= practised))
        .select(
            "user_id",
            F.least(native, practised).alias("low"),
            F.greatest(native, practised).alias("high"),
            F.when(either_side, 0)
            .when(native < practised, -1)
            .otherwise(1)
            .alias("side"),
            (F.size("natives").cast("bigint") * F.size("practises")).alias("n_options"),
        )
    )


def _get_pairable_circles(memberships: DataFrame) -> DataFrame:
    """Return the circles in which at least one pair is possible."""
    circles = memberships.groupBy(*_CIRCLE_KEY).agg(
        F.count("*").alias("n_seated"),
        F.min("user_id").alias("anchor"),
        ((F.min("side") <= 0) & (F.max("side") >= 0)).alias("two_sided"),
    )
    return circles.filter(F.col("two_sided") & (F.col("n_seated") > 1))


def _propose_pairs(
    memberships: DataFrame, iteration: int, table_size: int
) -> DataFrame:
    """Sort each hash bucket by side and pair rows from opposite ends, first with last.

    Members with the fewest options sort nearest the ends, as they are least likely to have a
    better proposal.
    """
    user_hash = F.xxhash64("user_id", F.lit(iteration))
    window = Window.partitionBy(*_CIRCLE_KEY, "table")
    rank = F.row_number().over(
        window.orderBy(F.col("side") / F.col("n_options"), user_hash, "user_id")
    )
    return (
        memberships.withColumn(
            "table", F.pmod(user_hash, F.ceil(F.col("n_seated") / table_size))
        )
        .withColumn("slot", F.least(rank, F.count("*").over(window) + 1 - rank))
        .groupBy(*_CIRCLE_KEY, "table", "slot", "n_seated")
        .agg(
            F.min("user_id").alias("one"),
            F.max("user_id").alias("other"),
            F.sum("side").alias("sides"),
        )
        .filter((F.col("one") != F.col("other")) & (F.abs("sides") < 2))
    )


def _select_mutual_pairs(proposals: DataFrame) -> DataFrame:
    """Keep the proposals that both members rank first, preferring smaller circles.

    All members use the same ordering, so the top proposal overall is always accepted.
    """
    user_ids = F.explode(F.array("one", "other")).alias("user_id")
    top_choices = (
        proposals.select(
            user_ids, F.struct("n_seated", "one", "other").alias("proposal")
        )
        .groupBy("user_id")
        .agg(F.min("proposal").alias("proposal"))
    )
    accepted = (
        top_choices.select("proposal.*")
        .groupBy("one", "other")
        .count()
        .filter("count = 2")
    )
    partner = F.when(F.col("user_id") == F.col("one"), F.col("other")).otherwise(
        F.col("one")
    )
    return accepted.select("one", "other", user_ids).select(
        "user_id", partner.alias("partner_id")
    )
