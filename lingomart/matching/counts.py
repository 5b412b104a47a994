"""Count potential partners per member and per language pair."""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import cycle
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lingomart.matching.pairs import LANGUAGE_PAIR_KEY, as_seekers, get_current_members
from lingomart.operators.skew import join_lookup
from lingomart.sources.scratch import materialize

# Counted subsets are drawn from members' native languages. Profiles with more native languages
# than this have too many subsets and are compared in blocks instead. Both methods are exact.
MAX_SUBSET_NATIVES = 8
PROFILES_PER_BLOCK = 8192

_PROFILE_KEY = ("natives", "practises")
_COUNT_COLUMNS = ("n_candidates", "n_teachers")


def compute_supply_and_demand(dim: DataFrame) -> DataFrame:
    """Count members with each pair of distinct languages (demand) and its reverse (supply)."""
    pairs = as_seekers(get_current_members(dim)).filter(
        F.col("native") != F.col("practised")
    )
    both_directions = F.array(
        F.struct("native", "practised", F.lit(True).alias("seeks")),
        F.struct(
            F.col("practised").alias("native"),
            F.col("native").alias("practised"),
            F.lit(False).alias("seeks"),
        ),
    )
    return (
        pairs.select(F.inline(both_directions))
        .groupBy(*LANGUAGE_PAIR_KEY)
        .agg(
            F.count_if("seeks").alias("n_seeking"),
            F.count_if(~F.col("seeks")).alias("n_offering"),
        )
        .filter(F.col("n_seeking") > 0)
        .withColumn("offer_ratio", F.col("n_offering") / F.col("n_seeking"))
    )


def count_candidates(dim: DataFrame) -> DataFrame:
    """Return each member's exact candidate and teacher counts. Teachers need only match one way."""
    members = get_current_members(dim)
    profiles = members.groupBy(*_PROFILE_KEY).agg(F.count("*").alias("n_members"))
    profiles = profiles.withColumn("profile", F.monotonically_increasing_id())
    profiles = materialize(profiles, "profiles", spread_by="profile")
    is_oversized = F.size("natives") > MAX_SUBSET_NATIVES
    regular = profiles.filter(~is_oversized)
    oversized = profiles.filter(is_oversized)
    terms = list(_count_by_subsets(regular))
    if not oversized.isEmpty():
        terms += [
            _count_in_blocks(oversized, profiles),
            _count_in_blocks(regular, oversized),
        ]

    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    totals = (
        reduce(DataFrame.union, terms)
        .groupBy("profile")
        .agg(*sums)
        .join(profiles, "profile")
    )
    self_match = F.arrays_overlap("natives", "practises").cast("int")
    return join_lookup(
        members, totals, _PROFILE_KEY, spread_by="user_id", how="left"
    ).select(
        "user_id",
        *((F.zeroifnull(name) - self_match).alias(name) for name in _COUNT_COLUMNS)
    )


def _count_by_subsets(profiles: DataFrame) -> Iterator[DataFrame]:
    """Yield signed inclusion-exclusion terms that sum to each profile's counts.

    Members who match on one language are added, those who match on two are subtracted, and so on.
    A subset lists languages that the partner teaches, followed by any that they learn; subsets
    with only taught languages give the teacher counts. Subsets are extended one language at a
    time, and pruned unless they occur on both the seeking and the offering side.
    """

    def encode_languages(taught: str, learned: str) -> Column:
        # Encode taught languages as negative numbers so that they sort first.
        taught_ids = F.transform(
            taught, lambda language: F.bitwise_not(_hash_language(language))
        )
        return F.sort_array(
            F.concat(taught_ids, F.transform(learned, _hash_language))
        ).alias("rest")

    seeking = F.struct(
        F.lit(0).cast("long").alias("n_offers"),
        encode_languages("practises", "natives"),
    )
    offering = F.struct(
        F.col("n_members").alias("n_offers"), encode_languages("natives", "practises")
    )
    empty_subset = F.array().cast("array<long>").alias("subset")
    subsets = profiles.select(
        "profile", F.inline(F.array(seeking, offering)), empty_subset
    )
    is_seeker = F.col("n_offers") == 0
    is_mutual = F.element_at("subset", -1) >= 0
    for sign in cycle((1, -1)):
        extended = subsets.select("*", F.posexplode("rest")).select(
            "profile",
            "n_offers",
            F.array_append("subset", F.col("col")).alias("subset"),
            F.slice("rest", F.col("pos") + 2, F.size("rest")).alias("rest"),
        )
        extended = extended.filter(F.get("subset", 0) < 0)
        offer_count = F.when(F.bool_or(is_seeker), F.sum("n_offers")).alias("n")
        subset_counts = (
            extended.groupBy("subset").agg(offer_count).filter(F.col("n") > 0)
        )
        subsets = materialize(
            join_lookup(extended, subset_counts, ["subset"], "profile"),
            "subsets",
            "profile",
        )
        yield subsets.filter(is_seeker).select(
            "profile",
            F.when(is_mutual, -sign * F.col("n")).alias("n_candidates"),
            F.when(~is_mutual, sign * F.col("n")).alias("n_teachers"),
        )
        if subsets.filter(is_seeker & (F.size("rest") > 0)).isEmpty():
            return


def _hash_language(language: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(language), 1)


def _count_in_blocks(seeking: DataFrame, offering: DataFrame) -> DataFrame:
    """Compute partial counts with a block nested-loop join of seeking and offering profiles."""

    def count_matches(seekers: pa.Table, offers: pa.Table) -> pa.Table:
        speaker_masks = defaultdict(int)
        learner_masks = defaultdict(int)
        for bit, offer in enumerate(offers.to_pylist()):
            for masks, name in (
                (speaker_masks, "natives"),
                (learner_masks, "practises"),
            ):
                for language in offer[name]:
                    masks[language] |= 1 << bit
        weights = offers["n_members"].to_numpy()

        def count_members(mask: int) -> int:
            packed = np.frombuffer(
                mask.to_bytes(len(weights) // 8 + 1, "little"), np.uint8
            )
            return (
                np.unpackbits(packed, count=len(weights), bitorder="little") @ weights
            )

        counts = np.zeros((2, len(seekers)), np.int64)
        for i, seeker in enumerate(seekers.to_pylist()):
            teacher_mask = reduce(
                or_, (speaker_masks[lang] for lang in seeker["practises"]), 0
            )
            student_mask = reduce(
                or_, (learner_masks[lang] for lang in seeker["natives"]), 0
            )
            counts[:, i] = count_members(teacher_mask & student_mask), count_members(
                teacher_mask
            )
        return pa.table([seekers["profile"], *counts], ["profile", *_COUNT_COLUMNS])

    block_counts = [df.count() // PROFILES_PER_BLOCK + 1 for df in (seeking, offering)]
    block_ids = [
        F.pmod(F.hash("profile"), F.lit(n_blocks)) for n_blocks in block_counts
    ]
    all_blocks = [
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        for n_blocks in block_counts
    ]
    seekers = seeking.withColumns(
        {"row": block_ids[0], "column": all_blocks[1]}
    ).groupBy("row", "column")
    offers = offering.withColumns(
        {"row": all_blocks[0], "column": block_ids[1]}
    ).groupBy("row", "column")
    schema = "profile long, n_candidates long, n_teachers long"
    return seekers.cogroup(offers).applyInArrow(count_matches, schema)
