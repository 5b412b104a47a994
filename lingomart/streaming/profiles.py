"""Streaming jobs for member profiles.

Member state never expires, so it is kept in a queryable table rather than in the state store.
Each micro-batch shuffles and writes rows only for the members it contains.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lingomart.matching.pairs import (
    LANGUAGE_FIELDS,
    LANGUAGE_PAIR_KEY,
    as_seekers,
    get_current_members,
    rank_partners,
    with_language_sets,
)
from lingomart.matching.recent import (
    DEFAULT_PARTNERS,
    recency_order,
    build_recency_shortlists,
)
from lingomart.operators import scd
from lingomart.operators.facts import get_latest_logins
from lingomart.operators.listings import get_daily_batches, drop_null_keys
from lingomart.operators.skew import Lookup, keep_first, keep_max_by
from lingomart.schemas import STAGING_SCHEMA, TEXT_FIELDS, TRACKED_FIELDS
from lingomart.sources.folders import Folder
from lingomart.sources.scratch import scratch_folder
from lingomart.streaming.keyed_table import KeyedStateTable
from lingomart.streaming.logins import LOOKAHEAD_DAYS


class LatestProfiles:
    """Each member's latest listing with all its fields. Rows may arrive in any order."""

    def __init__(self, folder: Folder) -> None:
        self._table = KeyedStateTable(folder, STAGING_SCHEMA, _get_latest_listings)

    def job(self, listings: DataFrame) -> DataStreamWriter:
        has_valid_login = F.datediff("last_login", "file_stamp") <= LOOKAHEAD_DAYS
        return self._table.maintain(
            drop_null_keys(listings).filter(has_valid_login), _get_latest_listings
        )

    def read(self) -> DataFrame:
        return self._table.state()


class ProfileChanges:
    """An append-only feed of new and changed profiles. Stamps must arrive complete and in order."""

    def __init__(self, folder: Folder) -> None:
        schema = StructType.fromDDL(
            "user_id bigint, changed_date date, change_type string"
        )
        for name in (*TRACKED_FIELDS, "previous_practicing"):
            schema.add(name, "string")
        self._table = KeyedStateTable(folder, schema, _get_latest_feed_entries)

    def job(self, listings: DataFrame) -> DataStreamWriter:
        return self._table.maintain(get_daily_batches(listings), self._changes)

    def read(self) -> DataFrame:
        return self._table.changes()

    def _changes(self, batch: DataFrame) -> DataFrame:
        profiles = scd.get_daily_profiles(batch)
        history = self._table.look_up(profiles).unionByName(
            profiles, allowMissingColumns=True
        )
        profile = F.struct(*TRACKED_FIELDS)
        previous = F.lag(profile).over(
            Window.partitionBy("user_id").orderBy("changed_date")
        )
        return (
            history.withColumn("previous", previous)
            .filter(
                F.col("change_type").isNull() & ~profile.eqNullSafe(F.col("previous"))
            )
            .withColumns(
                {
                    "change_type": F.when(F.col("previous").isNull(), "new").otherwise(
                        "changed"
                    ),
                    "previous_practicing": F.col("previous.practicing_language"),
                }
            )
        )


class NewcomerMatches:
    """Recommends partners from the warehouse when a member who is not in it first appears.

    Stamps must arrive complete and in order. The warehouse is read once, when the job is set up.
    """

    def __init__(
        self,
        folder: Folder,
        dim: DataFrame,
        facts: DataFrame,
        k: int = DEFAULT_PARTNERS,
    ) -> None:
        schema = "user_id bigint, first_stamp date, partner_rank int, partner_id bigint"
        self._table = KeyedStateTable(
            folder, StructType.fromDDL(schema), lambda matches: matches
        )
        self._dim, self._facts, self._k = dim, facts, k

    def job(self, listings: DataFrame) -> DataStreamWriter:
        logins = get_latest_logins(self._facts, self._dim)
        shortlists = Lookup(
            build_recency_shortlists(get_current_members(self._dim), logins, self._k)
        )
        bucketing = self._table.bucketing()
        folder = scratch_folder(listings.sparkSession, "known")
        bucketing.create_table(self._dim.select("user_id").distinct(), folder)
        members = bucketing.read_table(folder, "user_id bigint")
        valid_listings = listings.filter(F.col("user_id").isNotNull()).select(
            "user_id", F.col("file_stamp").alias("first_stamp"), *LANGUAGE_FIELDS
        )
        return self._table.maintain(
            valid_listings, lambda rows: self._match(rows, members, shortlists)
        )

    def read(self) -> DataFrame:
        return self._table.changes().filter(F.col("partner_id").isNotNull())

    def _match(
        self, batch: DataFrame, members: DataFrame, shortlists: Lookup
    ) -> DataFrame:
        first_rows = keep_first(
            batch, ["user_id"], by=["first_stamp", *LANGUAGE_FIELDS]
        )
        existing_ids = members.join(
            first_rows.select("user_id").hint("shuffle_hash"), "user_id", "semi"
        )
        existing_ids = existing_ids.union(
            self._table.look_up(first_rows).select("user_id")
        )
        new_members = with_language_sets(
            first_rows.join(existing_ids, "user_id", "left_anti")
        )
        candidates = shortlists.join(
            as_seekers(new_members), LANGUAGE_PAIR_KEY, spread_by="user_id"
        )
        matches = rank_partners(candidates, recency_order(), self._k, ["partner_login"])
        # Keep a row for unmatched new members so that later listings do not reprocess them.
        return new_members.join(matches, "user_id", "left")


def _get_latest_listings(rows: DataFrame) -> DataFrame:
    return keep_first(
        rows, ["user_id"], by=TEXT_FIELDS, newest=["last_login", "file_stamp"]
    )


def _get_latest_feed_entries(feed: DataFrame) -> DataFrame:
    """Return each member's latest feed entry, the baseline for change detection."""
    return keep_max_by(feed, ["user_id"], by=["changed_date"])
