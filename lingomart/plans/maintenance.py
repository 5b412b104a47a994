"""Jobs that change the warehouse outside the daily load: merges, reloads, rollbacks and repairs."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lingomart.functions.dates import business_day_to_stamp
from lingomart.operators import facts as fact_ops
from lingomart.operators import history, scd
from lingomart.operators.audits import find_key_violations
from lingomart.operators.listings import get_daily_batches, filter_by_login_date
from lingomart.schemas import FACT_SCHEMA
from lingomart.sources.folders import Folder
from lingomart.sources.load_log import REBUILT, Outcome
from lingomart.sources.scratch import materialize
from lingomart.sources.tables import RevisedTable, replace_table
from lingomart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class KeyViolationError(ValueError):
    """Raised when a table about to be published violates its primary key."""


class MergeResult(NamedTuple):
    dimension: DataFrame
    n_without_key: int


def merge_day(
    dim: DataFrame,
    rows: DataFrame,
    day: date,
    target: RevisedTable,
    quarantine: Folder,
    spec: scd.DimensionSpec = scd.MEMBER_SPEC,
    reserved_id: int = 0,
) -> MergeResult:
    """Merge the rows observed on ``day`` into ``dim`` and publish the result to ``target``.

    ``dim`` may be read from ``target``. Any earlier merge of the day is rolled back first. The
    day's rows with a null key are written to ``quarantine`` and counted.
    """
    null_key_rows = rows.filter(
        (F.col(spec.observed_on) == day) & F.col(spec.key).isNull()
    )
    n_without_key = replace_table(null_key_rows, quarantine, f"day={day}").count()
    if n_without_key:
        logger.warning(
            "%d rows of %s have no %s and are set aside.", n_without_key, day, spec.key
        )
    rolled_back = scd.rollback(dim, day)
    changes = materialize(
        scd.detect_daily_changes(rolled_back, rows, day, spec), "changes"
    )
    merged = scd.apply_changes(rolled_back, changes, spec, reserved_id)
    return MergeResult(target.replace(merged), n_without_key)


def merge_backlog(
    dim: DataFrame,
    rows: DataFrame,
    first_day: date,
    target: RevisedTable,
    spec: scd.DimensionSpec = scd.MEMBER_SPEC,
    reserved_id: int = 0,
) -> DataFrame:
    """Like ``merge_day`` for every day from ``first_day`` on, rewriting the dimension only once."""
    rolled_back = scd.rollback(dim, first_day)
    backlog = rows.filter(F.col(spec.observed_on) >= first_day)
    changes = materialize(
        scd.detect_backlog_changes(rolled_back, backlog, spec), "changes"
    )
    return target.replace(scd.apply_changes(rolled_back, changes, spec, reserved_id))


def roll_back(warehouse: Warehouse, day: date) -> None:
    """Roll back the loads of ``day`` and all later days, so that they can be reloaded."""
    draft = warehouse.draft()
    mutable_versions, _ = draft.check_out(day)
    draft.write_versions(scd.rollback(mutable_versions, day))
    draft.drop_days_from(day)
    draft.publish()
    warehouse.log.undo_from(business_day_to_stamp(day))


def reload_facts(warehouse: Warehouse, listings: DataFrame, day: date) -> None:
    """Overwrite one day's facts from a run's staging rows, leaving the dimension unchanged."""
    logins = fact_ops.get_distinct_logins(filter_by_login_date(listings, day))
    draft = warehouse.draft()
    draft.replace_facts(
        fact_ops.lookup_current_keys(logins, draft.open_versions()), day
    )
    draft.publish()


def add_late_logins(
    warehouse: Warehouse, listings: DataFrame, loaded_through: date
) -> None:
    """Append late-arriving logins that later crawls found for days that are already loaded."""
    late_logins = fact_ops.get_distinct_logins(
        listings.filter(F.col("last_login") <= loaded_through)
    )
    draft = warehouse.draft()
    keyed_logins = fact_ops.lookup_keys_as_of(late_logins, draft.dimension())
    candidate_facts = keyed_logins.filter(F.col("id").isNotNull()).select(
        *FACT_SCHEMA.names
    )
    draft.add_facts(
        fact_ops.find_rows_to_insert(draft.facts(), candidate_facts, FACT_SCHEMA.names)
    )
    draft.publish()


def rebuild(listings: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the dimension and fact tables as if all the given runs had been loaded day by day."""
    profiles = materialize(
        scd.get_daily_profiles(get_daily_batches(listings)), "profiles"
    )
    draft = warehouse.blank_draft()
    draft.write_versions(scd.new_versions(scd.detect_initial_load_changes(profiles)))
    dim = draft.dimension()
    logins = profiles.select("user_id", F.col("changed_date").alias("login_date"))
    draft.add_facts(
        fact_ops.join_periods_as_of(logins, fact_ops.get_validity_periods(dim))
    )
    _validate_primary_key(dim, ["id"])
    _validate_primary_key(draft.facts(), FACT_SCHEMA.names)
    last_day = max(map(date.fromisoformat, draft.contents.facts), default=None)
    if last_day:
        draft.mark_loaded(last_day)
    draft.publish()
    warehouse.log.undo_from(date.min)
    if last_day:
        warehouse.log.append(
            Outcome(
                business_day_to_stamp(last_day), REBUILT, loaded=True, finished=True
            )
        )


def repair_history(dim: DataFrame, facts: DataFrame, warehouse: Warehouse) -> None:
    """Publish a repaired dimension, and rekey each login to the version now valid on its date.

    The inputs may be the warehouse's own tables. Unrepairable versions and unmatched facts are
    quarantined, in one revision per repair. Loaded days remain marked as loaded.
    """
    warehouse.create()
    draft = warehouse.blank_draft()
    draft.contents.loaded_stamps = warehouse.contents().loaded_stamps
    draft.write_versions(history.repair_versions(dim))
    repaired = draft.dimension()
    logins = (
        fact_ops.get_member_facts(facts, dim)
        .groupBy("user_id", "login_date")
        .agg(F.max("id").alias("old_id"))
    )
    rekeyed = materialize(
        fact_ops.join_periods_as_of(logins, fact_ops.get_validity_periods(repaired)),
        "logins",
    )
    draft.add_facts(rekeyed.filter(F.col("id").isNotNull()))

    orphaned_facts = facts.join(
        dim.filter(F.col("user_id").isNotNull()), "id", "left_anti"
    )
    unmatched_facts = orphaned_facts.select(
        "id", "login_date", F.lit("no_member").alias("reason")
    ).union(
        rekeyed.filter(F.col("id").isNull()).select(
            "old_id", "login_date", F.lit("no_version")
        )
    )
    for name, rows in {
        "versions": history.find_unrepairable_versions(dim),
        "facts": unmatched_facts,
    }.items():
        RevisedTable(warehouse.quarantine / name, rows.schema).replace(rows)
    draft.publish()


def _validate_primary_key(rows: DataFrame, keys: list[str]) -> None:
    violations = find_key_violations(rows, keys).take(3)
    if violations:
        raise KeyViolationError(f"Key {keys} is violated, for example by {violations}.")
