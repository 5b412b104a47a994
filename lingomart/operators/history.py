"""Query, backfill and repair member histories that earlier loads may have left inconsistent.

Conflicts resolve to the version with the highest id, which was loaded last. Versions are first
deduplicated by date, so each member's window partition is bounded by the number of distinct dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lingomart.functions.text import empty_if_null
from lingomart.operators import scd
from lingomart.operators.intervals import (
    BLOCK_KEY,
    expand_days_to_blocks,
    split_spans_into_blocks,
)
from lingomart.operators.skew import keep_max_by
from lingomart.schemas import TRACKED_FIELDS
from lingomart.sources.scratch import materialize


def version_window() -> WindowSpec:
    """Return a window over each member's versions, oldest first."""
    return Window.partitionBy("user_id").orderBy("effective_date")


def get_current_profiles(dim: DataFrame, *columns: str) -> DataFrame:
    """Return ``user_id``, ``id`` and the given columns of each member's current version."""
    return _dedupe_by_max_id(scd.get_current_versions(dim), ["user_id"], columns)


def get_profiles_as_of(dim: DataFrame, day: date, *columns: str) -> DataFrame:
    """Return ``user_id``, ``id`` and the given columns of each member's version as of ``day``."""
    return _dedupe_by_max_id(scd.get_versions_as_of(dim, day), ["user_id"], columns)


def dedupe_versions(dim: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``user_id`` and ``effective_date``, keeping ``id`` and the given columns."""
    dated_versions = dim.filter(F.col("effective_date").isNotNull())
    return _dedupe_by_max_id(dated_versions, ["user_id", "effective_date"], columns)


def build_timeline(dim: DataFrame, *columns: str) -> DataFrame:
    """Split each member's history into non-overlapping periods, each with its highest-id version.

    Returns ``user_id``, ``valid_from``, ``valid_to`` (both inclusive), ``id`` and the given
    columns. Gaps between versions are not filled.
    """
    valid_versions = dim.filter(F.col("effective_date") <= F.col("expiration_date"))
    spans = _dedupe_by_max_id(
        valid_versions, ["user_id", "effective_date", "expiration_date"], columns
    )
    spans = spans.toDF("user_id", "valid_from", "valid_to", "id", *columns)
    span_window = Window.partitionBy("user_id").orderBy("valid_from", "valid_to")
    max_prior_end = F.max("valid_to").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_start = F.lead("valid_from").over(span_window)
    has_overlap = (F.col("valid_from") <= max_prior_end) | (
        next_start <= F.col("valid_to")
    )
    # Materialize the spans so the three downstream branches do not each repeat the shuffle.
    flagged = materialize(
        spans.withColumn("overlaps", has_overlap.eqNullSafe(True)), "spans"
    )
    non_overlapping = flagged.filter(~F.col("overlaps")).drop("overlaps")
    return non_overlapping.union(
        _resolve_overlaps(flagged.filter(F.col("overlaps")), columns)
    )


def build_untracked_history(
    staging: DataFrame, fields: Sequence[str] = ("city", "description", "image_url")
) -> DataFrame:
    """Build a history of fields the dimension does not track, with days observed per version."""
    spec = scd.DimensionSpec(tracked=tuple(fields), carried=(), tie_break=tuple(fields))
    day_window = Window.partitionBy("user_id").orderBy("changed_date")
    days_left = (
        F.count("*").over(Window.partitionBy("user_id"))
        - F.row_number().over(day_window)
        + 1
    )
    daily_profiles = scd.get_daily_profiles(staging, spec).withColumn(
        "days_left", days_left
    )
    changes = scd.detect_initial_load_changes(daily_profiles, spec).withColumnRenamed(
        "changed_date", "effective_date"
    )
    return scd.chain_versions(changes).select(
        "user_id",
        F.row_number().over(version_window()).alias("version_no"),
        *fields,
        "effective_date",
        "expiration_date",
        (F.col("days_left") - F.lead("days_left", 1, 0).over(version_window())).alias(
            "n_days"
        ),
    )


def merge_late_changes(
    dim: DataFrame, staging: DataFrame, loaded_through: date
) -> DataFrame:
    """Merge late-arriving observations for already loaded days into the stored history.

    Stored versions are always kept and take precedence over same-day observations. An observation
    is kept if it differs from the previous row. ``stored_id`` is null for inserted rows.
    """
    stored_versions = dedupe_versions(dim, *TRACKED_FIELDS).select(
        "user_id",
        "effective_date",
        F.col("id").alias("stored_id"),
        *(empty_if_null(name).alias(name) for name in TRACKED_FIELDS),
    )
    late_profiles = scd.get_daily_profiles(
        staging.filter(F.col("last_login") <= loaded_through)
    ).select("user_id", F.col("changed_date").alias("effective_date"), *TRACKED_FIELDS)
    is_stored = F.col("stored_id").isNotNull()
    precedence_window = Window.partitionBy("user_id").orderBy(
        "effective_date", is_stored.desc()
    )
    is_duplicate_date = (
        F.lag("effective_date")
        .over(precedence_window)
        .eqNullSafe(F.col("effective_date"))
    )
    profile_key = scd.comparison_key(TRACKED_FIELDS)
    is_unchanged = profile_key.eqNullSafe(F.lag(profile_key).over(version_window()))
    change_points = (
        stored_versions.unionByName(late_profiles, allowMissingColumns=True)
        .withColumn("day_taken", is_duplicate_date)
        .filter(~F.col("day_taken"))
        .withColumn("repeats", is_unchanged)
        .filter(is_stored | ~F.col("repeats"))
    )
    return scd.chain_versions(change_points).select(
        "user_id",
        "effective_date",
        "expiration_date",
        "is_current",
        "stored_id",
        *TRACKED_FIELDS,
    )


def find_unrepairable_versions(dim: DataFrame) -> DataFrame:
    """Return versions that cannot be repaired because ``user_id`` or ``effective_date`` is null."""
    return dim.filter(F.col("user_id").isNull() | F.col("effective_date").isNull())


def repair_versions(dim: DataFrame) -> DataFrame:
    """Drop duplicate and unchanged versions, and rebuild date ranges without gaps or overlaps."""
    versions = dedupe_versions(dim, *scd.MEMBER_SPEC.tracked, *scd.MEMBER_SPEC.carried)
    changes = scd.detect_initial_load_changes(
        versions.withColumnRenamed("effective_date", "changed_date")
    )
    retained_versions = changes.withColumnRenamed("changed_date", "effective_date")
    return scd.chain_versions(retained_versions).select(*scd.MEMBER_SPEC.columns)


def _resolve_overlaps(spans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split overlapping spans into disjoint periods and keep the highest-id version for each.

    That version can only change on a span's first day or the day after its last, so only those
    boundaries are looked up.
    """
    boundary_date = F.explode(F.array("valid_from", F.date_add("valid_to", 1))).alias(
        "valid_from"
    )
    member_window = Window.partitionBy("user_id")
    boundaries = spans.select("user_id", boundary_date).distinct()
    periods = boundaries.withColumns(
        {
            "valid_to": F.date_sub(
                F.lead("valid_from").over(member_window.orderBy("valid_from")), 1
            ),
            "n_days": F.datediff(
                *(agg_fn("valid_from").over(member_window) for agg_fn in (F.max, F.min))
            ),
        }
    )
    day_bounds = {
        "start": F.unix_date("valid_from"),
        "stop": F.unix_date("valid_to") + 1,
    }
    join_keys = ["user_id", *BLOCK_KEY]
    latest_per_block = _dedupe_by_max_id(
        split_spans_into_blocks(spans.withColumns(day_bounds)), join_keys, columns
    )
    candidates = expand_days_to_blocks(periods, "valid_from", F.col("n_days")).join(
        latest_per_block, join_keys
    )
    return _dedupe_by_max_id(candidates, ["user_id", "valid_from", "valid_to"], columns)


def _dedupe_by_max_id(
    versions: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    member_versions = versions.filter(F.col("user_id").isNotNull())
    return keep_max_by(member_versions.select(*keys, "id", *columns), keys, by=["id"])
