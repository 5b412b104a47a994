"""Data quality audits in place of database constraints, and profiling of crawled data."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lingomart.operators.facts import get_member_facts
from lingomart.operators.listings import get_daily_batch, drop_null_keys
from lingomart.operators.scd import get_current_versions, is_valid_on
from lingomart.operators.skew import join_aggregate
from lingomart.schemas import LISTING_FIELDS


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that contain a null or are duplicated, with ``reason`` and ``n_rows``."""
    has_null = F.array_contains(F.array(*map(F.isnull, keys)), True)
    reason = F.when(has_null, "null").when(F.col("n_rows") > 1, "repeated")
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    return key_counts.select(*keys, reason.alias("reason"), "n_rows").filter(
        F.col("reason").isNotNull()
    )


def find_warehouse_key_violations(
    dim: DataFrame, facts: DataFrame, staging: DataFrame
) -> DataFrame:
    """Check both primary keys and the unenforced natural keys, and return a single report."""

    def check_key(
        check_name: str, df: DataFrame, id_column: str, date_column: str = ""
    ) -> DataFrame:
        keys = [id_column, date_column] if date_column else [id_column]
        return find_key_violations(df, keys).select(
            F.lit(check_name).alias("check_name"),
            F.col(id_column).alias("key_id"),
            (F.col(date_column) if date_column else F.lit(None).cast("date")).alias(
                "key_date"
            ),
            "reason",
            "n_rows",
        )

    checks = [
        check_key("dim_key", dim, "id"),
        check_key("fact_key", facts, "id", "login_date"),
        check_key("one_current", get_current_versions(dim), "user_id"),
        check_key("version_start", dim, "user_id", "effective_date"),
        check_key("staged_member", staging, "user_id", "file_stamp"),
    ]
    return reduce(DataFrame.unionByName, checks)


def audit_intervals(dim: DataFrame) -> DataFrame:
    """Return members with overlaps, gaps or invalid dates, or without exactly one current version.

    Uses a sweep line: each version adds 1 to the member's coverage on its first day and subtracts
    1 after its last, so a running sum finds overlaps and gaps without pairwise comparisons.
    """
    has_valid_dates = (F.col("effective_date") <= F.col("expiration_date")).eqNullSafe(
        True
    )
    boundaries = F.array(
        F.unix_date("effective_date"), F.unix_date("expiration_date") + 1
    )
    is_start = F.col("edge") == 0
    deltas = (
        dim.filter(F.col("user_id").isNotNull())
        .select("*", F.posexplode(boundaries).alias("edge", "edge_day"))
        .groupBy("user_id", F.when(has_valid_dates, F.col("edge_day")).alias("day"))
        .agg(
            F.sum(F.when(is_start, 1).otherwise(-1)).alias("step"),
            F.count_if(is_start).alias("n_versions"),
            F.count_if(is_start & F.col("is_current")).alias("n_current"),
            F.count_if(is_start & ~has_valid_dates).alias("n_broken"),
        )
    )
    day_window = Window.partitionBy("user_id").orderBy("day")
    segments = deltas.withColumns(
        {
            "coverage": F.sum("step").over(day_window),
            "length": F.coalesce(
                F.lead("day").over(day_window) - F.col("day"), F.lit(0)
            ),
        }
    )
    member_stats = segments.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in ("n_versions", "n_current", "n_broken")),
        F.sum(F.when(F.col("coverage") > 1, F.col("length")).otherwise(0)).alias(
            "overlap_days"
        ),
        F.sum(F.when(F.col("coverage") == 0, F.col("length")).otherwise(0)).alias(
            "gap_days"
        ),
    )
    has_violations = F.greatest("n_broken", "overlap_days", "gap_days") > 0
    return member_stats.filter((F.col("n_current") != 1) | has_violations)


def audit_facts(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Return invalid fact rows, each with its first failed check in ``problem``."""
    versions = dim.select(
        "id",
        "user_id",
        "effective_date",
        "expiration_date",
        F.lit(True).alias("has_version"),
    )
    duplicates = (
        get_member_facts(facts, dim)
        .groupBy("user_id", "login_date")
        .agg(F.count("*").alias("n_facts"), F.max("id").alias("counted_id"))
        .filter(F.col("n_facts") > 1)
    )
    problem = (
        F.when(F.col("has_version").isNull(), "orphan")
        .when(F.col("user_id").isNull(), "no_member")
        .when(~is_valid_on(F.col("login_date")).eqNullSafe(True), "outside_version")
        .when(F.col("id") < F.col("counted_id"), "double_count")
    )
    return (
        join_aggregate(
            facts.join(versions, "id", "left"),
            duplicates,
            ["user_id", "login_date"],
            "left",
        )
        .select("id", "login_date", "user_id", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def reconcile_day(
    staging: DataFrame, dim: DataFrame, facts: DataFrame, day: date
) -> DataFrame:
    """Reconcile a day's loaded facts against its staged batch, per member."""
    staged = drop_null_keys(get_daily_batch(staging, day)).select(
        "user_id", F.lit("staged").alias("source")
    )
    loaded = get_member_facts(facts.filter(F.col("login_date") == day), dim)
    combined = staged.union(loaded.select("user_id", F.lit("fact"))).union(
        dim.select("user_id", F.lit("version"))
    )
    source_counts = combined.groupBy("user_id").agg(
        *(
            F.count_if(F.col("source") == source).alias(f"{source}_rows")
            for source in ("staged", "fact", "version")
        )
    )
    status = (
        F.when(F.col("staged_rows") == 0, "not_staged")
        .when(F.col("fact_rows") == 1, "matched")
        .when(F.col("fact_rows") > 1, "double_loaded")
        .when(F.col("version_rows") > 0, "not_loaded")
        .otherwise("unknown_member")
    )
    return source_counts.filter(F.greatest("staged_rows", "fact_rows") > 0).select(
        "user_id", "staged_rows", "fact_rows", status.alias("status")
    )


def profile_columns(
    staging: DataFrame, fields: Sequence[str] = LISTING_FIELDS
) -> DataFrame:
    """Compute null, empty and distinct counts and string lengths per field and run."""
    as_strings = staging.select(
        "file_stamp", *(F.col(name).cast("string") for name in fields)
    )
    value_counts = (
        as_strings.unpivot("file_stamp", list(fields), "field_name", "value")
        .groupBy("file_stamp", "field_name", "value")
        .count()
    )
    value = F.col("value")
    count = F.col("count")
    length = F.length("value")
    return value_counts.groupBy("file_stamp", "field_name").agg(
        F.sum(count).alias("n_rows"),
        F.sum(F.when(value.isNull(), count).otherwise(0)).alias("n_null"),
        F.sum(F.when(value == "", count).otherwise(0)).alias("n_empty"),
        F.count(value).alias("n_distinct"),
        F.max(length).alias("max_length"),
        (F.sum(length * count) / F.sum(F.when(value.isNotNull(), count))).alias(
            "mean_length"
        ),
    )


def count_missed_logins(staging: DataFrame) -> DataFrame:
    """Count, per day, logins that appear in some crawl but are missing from that day's batch.

    A listing shows only the latest login, so this is a lower bound on the fact table's undercount.
    """
    expected_stamp = F.date_add("last_login", 1)
    logins = (
        drop_null_keys(staging)
        .groupBy("user_id", F.col("last_login").alias("login_date"))
        .agg(
            F.max(F.col("file_stamp") == expected_stamp).alias("loaded"),
            F.max(F.col("file_stamp") < expected_stamp).alias("early"),
        )
    )
    is_missed = ~F.col("loaded")
    return logins.groupBy("login_date").agg(
        F.count("*").alias("n_seen"),
        F.count_if("loaded").alias("n_loaded"),
        F.count_if(is_missed & F.col("early")).alias("n_early"),
        F.count_if(is_missed & ~F.col("early")).alias("n_late"),
        (F.count_if(is_missed) / F.count("*")).alias("missed_share"),
    )
