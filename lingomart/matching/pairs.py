"""Language pair expansion and the shortlist join shared by all top-k matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lingomart.functions.languages import language_set
from lingomart.operators.history import get_current_profiles
from lingomart.operators.skew import join_lookup, keep_top_k

LANGUAGE_FIELDS = ("native_language", "practicing_language")

# Join key for a language pair, always from the perspective of the member seeking a partner.
LANGUAGE_PAIR_KEY = ("native", "practised")


def with_language_sets(profiles: DataFrame) -> DataFrame:
    """Replace the two stored language lists with the arrays ``natives`` and ``practises``."""
    natives, practises = map(language_set, LANGUAGE_FIELDS)
    return profiles.withColumns({"natives": natives, "practises": practises}).drop(
        *LANGUAGE_FIELDS
    )


def get_current_members(dim: DataFrame, *columns: str) -> DataFrame:
    """Return ``user_id``, the language sets and the given columns for every current profile."""
    return with_language_sets(
        get_current_profiles(dim, *LANGUAGE_FIELDS, *columns)
    ).drop("id")


def as_seekers(members: DataFrame) -> DataFrame:
    """Explode each member into one row per (native, practised) language pair."""
    return members.withColumn("native", F.explode("natives")).withColumn(
        "practised", F.explode("practises")
    )


def as_offers(members: DataFrame) -> DataFrame:
    """Explode each member, as ``partner_id``, into one row per seeker language pair they match."""
    reversed_pairs = members.withColumn("native", F.explode("practises")).withColumn(
        "practised", F.explode("natives")
    )
    return reversed_pairs.withColumnRenamed("user_id", "partner_id").drop(
        "natives", "practises"
    )


def shortlist(
    offers: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    key_hash: Column | None = None,
) -> DataFrame:
    """Keep the top ``k + 1`` offers per key, so that ``k`` remain after dropping a self-match.

    Rows enter the shuffle sorted by ``key_hash``, a number that must depend only on ``keys``.
    """
    # Sorting by a hash first avoids most string comparisons on the key columns.
    hashed = offers.withColumn(
        "_hash", F.xxhash64(*keys) if key_hash is None else key_hash
    )
    return keep_top_k(hashed, ["_hash", *keys], order, k + 1).drop("_hash", "rank")


def find_best_partners(
    seekers: DataFrame,
    shortlists: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    columns: Sequence[str] = (),
    extra_group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each seeker's top ``k`` distinct partners from the shortlists of all their pairs.

    The result is exact as long as ``order`` ranks a shortlist identically for every seeker joined
    to it. Returns ``user_id``, ``partner_rank``, ``partner_id`` and ``columns``, which must include
    those used by ``order``. Ranks are computed per ``user_id`` and ``extra_group_cols``.
    """
    matches = join_lookup(seekers, shortlists, keys, spread_by="user_id")
    return rank_partners(matches, order, k, columns, extra_group_cols)


def rank_partners(
    matches: DataFrame,
    order: Sequence[Column | str],
    k: int,
    columns: Sequence[str] = (),
    extra_group_cols: Sequence[str] = (),
) -> DataFrame:
    """Rank each member's distinct partners, excluding self-matches, and keep the top ``k``."""
    candidates = matches.filter(F.col("user_id") != F.col("partner_id"))
    group_cols = ["user_id", *extra_group_cols]
    partner_cols = ["partner_id", *columns]
    ranked = keep_top_k(
        candidates,
        group_cols,
        [*order, *partner_cols],
        k,
        rank="partner_rank",
        distinct=True,
    )
    return ranked.select(*group_cols, "partner_rank", *partner_cols)
