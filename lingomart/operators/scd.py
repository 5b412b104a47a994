"""Maintain a type-2 slowly changing dimension.

A dimension has one row per version: ``id``, the natural key, the attributes, ``is_current``,
``effective_date`` and ``expiration_date``, both inclusive. Loading is done in two steps. First a
*change set* is computed, with one row per version to insert; then it is applied.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lingomart.functions.dates import ONE_DAY
from lingomart.functions.text import empty_if_null
from lingomart.operators.numbering import assign_ids, number_rows
from lingomart.operators.skew import join_aggregate, keep_first
from lingomart.schemas import CARRIED_FIELDS, OPEN_END, TEXT_FIELDS, TRACKED_FIELDS


@dataclass(frozen=True)
class DimensionSpec:
    """The source columns that define a dimension. The defaults describe the member dimension.

    Attributes:
        key: The natural key.
        tracked: String columns whose change creates a new version. Null is stored as ``''``.
        carried: Columns that are copied from the source row that creates a version.
        observed_on: The column holding the date on which a row was observed.
        tie_break: Sort columns used to deduplicate rows with the same key and date.
    """

    key: str = "user_id"
    tracked: tuple[str, ...] = TRACKED_FIELDS
    carried: tuple[str, ...] = CARRIED_FIELDS
    observed_on: str = "last_login"
    tie_break: tuple[str, ...] = TEXT_FIELDS

    @property
    def columns(self) -> tuple[str, ...]:
        validity_cols = ("is_current", "effective_date", "expiration_date")
        return ("id", self.key, *self.tracked, *self.carried, *validity_cols)


MEMBER_SPEC = DimensionSpec()


def comparison_key(columns: Sequence[str]) -> Column:
    """Combine string columns into a struct for comparison, treating null as ``''``."""
    return F.struct(*(empty_if_null(name).alias(name) for name in columns))


def get_current_versions(dim: DataFrame) -> DataFrame:
    """Return the versions flagged as current."""
    return dim.filter(F.col("is_current"))


def is_valid_on(day: date | Column) -> Column:
    """Check whether a version's validity period includes ``day``; never true if a bound is null."""
    return F.lit(day).between(F.col("effective_date"), F.col("expiration_date"))


def get_versions_as_of(dim: DataFrame, day: date) -> DataFrame:
    """Return the versions that were valid on ``day``."""
    return dim.filter(is_valid_on(day))


def highest_id(rows: DataFrame) -> int:
    """Return the maximum ``id`` of a dimension or fact table, or 0 if it is empty."""
    return rows.agg(F.max("id")).collect()[0][0] or 0


def rollback(dim: DataFrame, day: date) -> DataFrame:
    """Roll back the loads of ``day`` and later: drop their versions and reopen those they expired."""
    should_drop = (F.col("effective_date") >= day).eqNullSafe(True)
    should_reopen = F.col("expiration_date") >= day - ONE_DAY
    return _set_validity(
        dim.filter(~should_drop), should_reopen, F.lit(OPEN_END), is_current=True
    )


def find_versions_to_reopen(
    dim: DataFrame, day: date, spec: DimensionSpec = MEMBER_SPEC
) -> DataFrame:
    """Return the versions that the load of ``day`` expired and replaced with a new version."""
    expired = dim.filter(
        ~F.col("is_current") & (F.col("expiration_date") == day - ONE_DAY)
    )
    changed_keys = (
        dim.filter(F.col("effective_date") == day).select(spec.key).distinct()
    )
    return join_aggregate(expired, changed_keys, [spec.key], "left_semi").select(
        *dim.columns
    )


def to_change_set(rows: DataFrame, spec: DimensionSpec = MEMBER_SPEC) -> DataFrame:
    """Project source rows onto the change set schema."""
    return rows.select(
        spec.key,
        *(empty_if_null(name).alias(name) for name in spec.tracked),
        *spec.carried,
        F.lit(True).alias("is_changed"),
        F.col(spec.observed_on).alias("changed_date"),
    )


def get_daily_profiles(rows: DataFrame, spec: DimensionSpec = MEMBER_SPEC) -> DataFrame:
    """Deduplicate source rows to one per key and day, in the change set schema."""
    grain = (spec.key, spec.observed_on)
    required_cols = dict.fromkeys(
        (*grain, *spec.tie_break, *spec.tracked, *spec.carried)
    )
    valid_rows = rows.filter(
        F.col(spec.key).isNotNull() & F.col(spec.observed_on).isNotNull()
    )
    return to_change_set(
        keep_first(valid_rows.select(*required_cols), grain, by=spec.tie_break), spec
    )


def detect_changes(
    dim: DataFrame,
    rows: DataFrame,
    day: date,
    spec: DimensionSpec = MEMBER_SPEC,
    null_safe: bool = True,
) -> DataFrame:
    """Return the rows of ``day``, including duplicates, that match no version valid the day before.

    With ``null_safe=False`` a null in a tracked column matches nothing, as in plain SQL.
    """
    incoming = rows.filter(
        (F.col(spec.observed_on) == day) & F.col(spec.key).isNotNull()
    )
    previous = get_versions_as_of(dim, day - ONE_DAY)
    if null_safe:
        filled_cols = {name: empty_if_null(name) for name in spec.tracked}
        incoming = incoming.withColumns(filled_cols)
        previous = previous.withColumns(filled_cols)
    join_keys = [spec.key, *spec.tracked]
    existing_profiles = previous.select(*join_keys).distinct()
    return to_change_set(
        join_aggregate(incoming, existing_profiles, join_keys, "left_anti"), spec
    )


def detect_daily_changes(
    dim: DataFrame, rows: DataFrame, day: date, spec: DimensionSpec = MEMBER_SPEC
) -> DataFrame:
    """Compute one day's change set against a dimension that has been rolled back to that day."""
    profiles = get_daily_profiles(rows.filter(F.col(spec.observed_on) == day), spec)
    return find_unmatched_profiles(dim, profiles, spec)


def find_unmatched_profiles(
    dim: DataFrame, profiles: DataFrame, spec: DimensionSpec = MEMBER_SPEC
) -> DataFrame:
    """Filter one day's ``get_daily_profiles`` output to rows that match no current version."""
    return profiles.join(
        _get_current_profiles(dim, spec), [spec.key, *spec.tracked], "left_anti"
    )


def detect_backlog_changes(
    dim: DataFrame, rows: DataFrame, spec: DimensionSpec = MEMBER_SPEC
) -> DataFrame:
    """Compute in a single pass the change sets that merging each day in order would produce.

    Up to a key's first change, a day is compared with the stored current versions, of which a
    corrupt history can have several. After that, a day is compared with the previous one.
    """
    current_profiles = _get_current_profiles(dim, spec).withColumn(
        "_stored", F.lit(True)
    )
    profiles = get_daily_profiles(rows, spec).join(
        current_profiles, [spec.key, *spec.tracked], "left"
    )
    window = Window.partitionBy(spec.key).orderBy("changed_date")
    is_unmatched = F.col("_stored").isNull()
    has_prior_change = F.max(is_unmatched).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    profile = comparison_key(spec.tracked)
    is_changed = F.when(
        has_prior_change, profile != F.lag(profile).over(window)
    ).otherwise(is_unmatched)
    return (
        profiles.withColumn("is_changed", is_changed)
        .filter("is_changed")
        .drop("_stored")
    )


def detect_initial_load_changes(
    profiles: DataFrame, spec: DimensionSpec = MEMBER_SPEC
) -> DataFrame:
    """Compute the change set of ``get_daily_profiles`` output against an empty dimension."""
    profile = comparison_key(spec.tracked)
    previous = F.lag(profile).over(Window.partitionBy(spec.key).orderBy("changed_date"))
    return profiles.withColumn("is_changed", ~profile.eqNullSafe(previous)).filter(
        "is_changed"
    )


def find_versions_to_expire(
    dim: DataFrame, changes: DataFrame, spec: DimensionSpec = MEMBER_SPEC
) -> DataFrame:
    """Return the current versions that a change set supersedes."""
    changed_keys = changes.select(spec.key).distinct()
    superseded = join_aggregate(
        get_current_versions(dim), changed_keys, [spec.key], "left_semi"
    )
    return superseded.select(*dim.columns)


def expire_versions(
    dim: DataFrame, changes: DataFrame, spec: DimensionSpec = MEMBER_SPEC
) -> DataFrame:
    """Return the dimension with current versions expired the day before their key's first change."""
    first_changes = changes.groupBy(spec.key).agg(
        F.min("changed_date").alias("changed_date")
    )
    return _expire(dim, first_changes, spec)


def new_versions(
    changes: DataFrame, after_id: int = 0, spec: DimensionSpec = MEMBER_SPEC
) -> DataFrame:
    """Build the versions to insert for a change set, with surrogate keys above ``after_id``."""
    versions = chain_versions(
        changes.withColumnRenamed("changed_date", "effective_date"), spec.key
    )
    return assign_ids(versions, [spec.key, "effective_date"], after_id).select(
        *spec.columns
    )


def apply_changes(
    dim: DataFrame,
    changes: DataFrame,
    spec: DimensionSpec = MEMBER_SPEC,
    reserved_id: int = 0,
) -> DataFrame:
    """Expire the superseded versions and insert the new ones.

    ``changes`` is read twice, so pass a materialized table. New ids are greater than all existing
    ids and than ``reserved_id``, which prevents reuse of ids referenced by orphaned facts.
    """
    after_id = max(highest_id(dim), reserved_id)
    return expire_versions(dim, changes, spec).unionByName(
        new_versions(changes, after_id, spec)
    )


def apply_daily_changes(
    dim: DataFrame, changes: DataFrame, after_id: int, spec: DimensionSpec = MEMBER_SPEC
) -> DataFrame:
    """Like ``apply_changes``, but assume at most one change per key to avoid two shuffles."""
    validity_cols = {"is_current": F.lit(True), "expiration_date": F.lit(OPEN_END)}
    inserts = changes.withColumnRenamed("changed_date", "effective_date").withColumns(
        validity_cols
    )
    inserts_with_ids = assign_ids(inserts, [spec.key, "effective_date"], after_id)
    return _expire(dim, changes, spec).unionByName(
        inserts_with_ids.select(*spec.columns)
    )


def backfill(rows: DataFrame, spec: DimensionSpec = MEMBER_SPEC) -> DataFrame:
    """Build a full dimension from source rows that span multiple days."""
    return new_versions(
        detect_initial_load_changes(get_daily_profiles(rows, spec), spec), spec=spec
    )


def chain_versions(versions: DataFrame, key: str = MEMBER_SPEC.key) -> DataFrame:
    """Expire each version the day before the key's next one starts; the latest stays current."""
    next_start = F.lead("effective_date").over(
        Window.partitionBy(key).orderBy("effective_date")
    )
    return versions.withColumns(
        {
            "is_current": next_start.isNull(),
            "expiration_date": F.coalesce(F.date_sub(next_start, 1), F.lit(OPEN_END)),
        }
    )


def assign_new_surrogate_keys(
    dim: DataFrame, rows: DataFrame, spec: DimensionSpec = MEMBER_SPEC
) -> DataFrame:
    """Assign ids to natural keys absent from the dimension, continuing its sequence without gaps."""
    first_seen = (
        rows.filter(F.col(spec.key).isNotNull() & F.col(spec.observed_on).isNotNull())
        .groupBy(spec.key)
        .agg(F.min(spec.observed_on).alias("effective_date"))
    )
    new_keys = first_seen.join(dim.select(spec.key).distinct(), spec.key, "left_anti")
    return number_rows(new_keys, ["effective_date", spec.key]).select(
        (F.col("row_no") + highest_id(dim)).alias("id"), spec.key, "effective_date"
    )


def _get_current_profiles(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    tracked_cols = (empty_if_null(name).alias(name) for name in spec.tracked)
    return get_current_versions(dim).select(spec.key, *tracked_cols).distinct()


def _expire(dim: DataFrame, first_changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    change_dates = first_changes.select(
        spec.key, F.col("changed_date").alias("_changed")
    )
    joined = join_aggregate(get_current_versions(dim), change_dates, [spec.key], "left")
    should_expire = F.col("_changed").isNotNull()
    updated = _set_validity(
        joined, should_expire, F.date_sub("_changed", 1), is_current=False
    )
    # Expired versions bypass the join, so the history is never shuffled.
    return updated.select(*dim.columns).union(
        dim.filter(~F.col("is_current").eqNullSafe(True))
    )


def _set_validity(
    dim: DataFrame, where: Column, expiration_date: Column, is_current: bool
) -> DataFrame:
    return dim.withColumns(
        {
            "is_current": F.when(where, is_current).otherwise(F.col("is_current")),
            "expiration_date": F.when(where, expiration_date).otherwise(
                F.col("expiration_date")
            ),
        }
    )
