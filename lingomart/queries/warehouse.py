"""Dimension and fact table maintenance steps, each exposed as a standalone query."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lingomart.operators import facts, history, scd
from lingomart.operators.listings import get_daily_batches, get_daily_batch
from lingomart.plans import maintenance
from lingomart.queries import dataset
from lingomart.queries.dataset import FIRST_STAGED_DAY, LAST_LOADED_DAY, AS_OF_DAY
from lingomart.queries.loads import aggregate_facts_by_version
from lingomart.schemas import DIMENSION_SCHEMA, FACT_SCHEMA
from lingomart.sources.scratch import scratch_folder
from lingomart.sources.tables import RevisedTable, replace_table
from lingomart.sources.warehouse import Warehouse

# The earliest day that ``scd2_rollback`` reverts.
ROLLBACK_DAY = date(2022, 6, 13)


def dim_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current dimension versions."""
    return scd.get_current_versions(dataset.dimension(spark, data_dir))


def dim_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the dimension on ``AS_OF_DAY``.

    Filters on validity dates only, so a member with overlapping versions appears more than once.
    """
    return scd.get_versions_as_of(dataset.dimension(spark, data_dir), AS_OF_DAY)


def change_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the daily batches of all runs onto the change set schema."""
    return scd.to_change_set(get_daily_batches(dataset.listings(spark, data_dir)))


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the change set for the last loaded day.

    Compares against the previous day's versions, so the result is the same whether or not the day
    has already been loaded.
    """
    batch = get_daily_batch(dataset.listings(spark, data_dir), LAST_LOADED_DAY)
    changes = scd.detect_changes(
        dataset.dimension(spark, data_dir), batch, LAST_LOADED_DAY
    )
    return replace_table(changes, scratch_folder(spark, "staging"), "changes")


def versions_to_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions expired by the last load, which a rollback would reopen."""
    return scd.find_versions_to_reopen(
        dataset.dimension(spark, data_dir), LAST_LOADED_DAY
    )


def versions_to_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions superseded by the first staged day's changes."""
    return scd.find_versions_to_expire(*_load_dimension_and_changes(spark, data_dir))


def scd2_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension after expiring the versions superseded on the first staged day."""
    return scd.expire_versions(*_load_dimension_and_changes(spark, data_dir))


def scd2_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions to insert for the first staged day, with new surrogate keys."""
    dim, changes = _load_dimension_and_changes(spark, data_dir)
    return scd.new_versions(changes, after_id=scd.highest_id(dim))


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-merge the last loaded day from its second crawl and return the stored dimension."""
    return _merge(spark, data_dir, LAST_LOADED_DAY)


def scd2_merge_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the first staged day and return the stored dimension.

    Changed members get a new version. Members absent from the batch are unchanged.
    """
    return _merge(spark, data_dir, FIRST_STAGED_DAY)


def scd2_merge_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all staged days in a single batch and return the stored dimension.

    Equivalent to one merge per day, but writes the dimension only once.
    """
    target = RevisedTable(scratch_folder(spark, "dimension"), DIMENSION_SCHEMA)
    backlog = get_daily_batches(dataset.listings(spark, data_dir))
    dim = dataset.dimension(spark, data_dir)
    return maintenance.merge_backlog(dim, backlog, FIRST_STAGED_DAY, target)


def scd2_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the last week of loads and return each remaining version with its fact count.

    Use this when a bad crawl is detected days later and all subsequent days must be reloaded.
    """
    warehouse = dataset.copy_warehouse(spark, data_dir)
    maintenance.roll_back(warehouse, ROLLBACK_DAY)
    return aggregate_facts_by_version(warehouse)


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full dimension from every observed login, including late-arriving rows.

    This is more complete than the daily loads, which drop rows outside their business date.
    """
    return scd.backfill(dataset.listings(spark, data_dir))


def scd2_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history with late-arriving changes merged in.

    A stale listing can reveal a change that the daily load missed.
    """
    return history.merge_late_changes(
        dataset.dimension(spark, data_dir),
        dataset.listings(spark, data_dir),
        LAST_LOADED_DAY,
    )


def scd2_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write repaired history to a new warehouse and return each version with its fact count.

    Afterwards each member has one current version and no gaps, overlaps or duplicate logins.
    """
    warehouse = dataset.create_warehouse(spark)
    dim = dataset.dimension(spark, data_dir)
    maintenance.repair_history(dim, dataset.facts(spark, data_dir), warehouse)
    return aggregate_facts_by_version(warehouse)


def description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each member's city, description and photo.

    The dimension updates these fields only when a tracked field also changes.
    """
    return history.build_untracked_history(dataset.listings(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to staged members not yet in the dimension.

    Regular loads generate keys with gaps. This is for consumers that need a gapless sequence.
    """
    dim = dataset.dimension(spark, data_dir)
    return scd.assign_new_surrogate_keys(dim, dataset.listings(spark, data_dir))


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the member's current surrogate key for each login in the daily batches."""
    logins = facts.get_distinct_logins(
        get_daily_batches(dataset.listings(spark, data_dir))
    )
    return facts.lookup_current_keys(logins, dataset.dimension(spark, data_dir))


def fact_key_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate key for each observed login as of its login date.

    Using the current version would attribute historical logins to the wrong profile.
    """
    logins = facts.get_distinct_logins(dataset.listings(spark, data_dir))
    keyed_logins = facts.lookup_keys_as_of(logins, dataset.dimension(spark, data_dir))
    return keyed_logins.filter(F.col("id").isNotNull())


def fact_reload_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the last loaded day's facts from its second crawl and return the fact table.

    The dimension and all other days are unchanged.
    """
    warehouse = _copy_with_deduped_facts(spark, data_dir)
    batch = get_daily_batch(dataset.listings(spark, data_dir), LAST_LOADED_DAY)
    maintenance.reload_facts(warehouse, batch, LAST_LOADED_DAY)
    return warehouse.facts()


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert late-arriving logins and return the fact table with the new rows flagged.

    Later crawls contain logins that the original day's run missed. The insert is idempotent.
    """
    warehouse = _copy_with_deduped_facts(spark, data_dir)
    maintenance.add_late_logins(
        warehouse, dataset.listings(spark, data_dir), LAST_LOADED_DAY
    )
    existing = (
        dataset.facts(spark, data_dir).distinct().withColumn("is_new", F.lit(False))
    )
    return (
        warehouse.facts()
        .join(existing, FACT_SCHEMA.names, "left")
        .fillna({"is_new": True})
    )


def _load_dimension_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dim = dataset.dimension(spark, data_dir)
    batch = get_daily_batch(dataset.listings(spark, data_dir), FIRST_STAGED_DAY)
    return dim, scd.detect_daily_changes(dim, batch, FIRST_STAGED_DAY)


def _merge(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    output_dir = scratch_folder(spark, "merge")
    dim = dataset.dimension(spark, data_dir)
    batch = get_daily_batch(dataset.listings(spark, data_dir), day)
    target = RevisedTable(output_dir / "dimension", DIMENSION_SCHEMA)
    return maintenance.merge_day(
        dim, batch, day, target, output_dir / "keyless_rows"
    ).dimension


def _copy_with_deduped_facts(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = dataset.create_warehouse(spark)
    logins = dataset.facts(spark, data_dir).distinct()
    warehouse.import_tables(dataset.dimension(spark, data_dir), logins)
    return warehouse
