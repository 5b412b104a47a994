"""Look up dimension surrogate keys for logins, and query logins from the fact table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lingomart.functions.text import empty_if_null
from lingomart.operators.history import build_timeline
from lingomart.operators.scd import get_current_versions
from lingomart.operators.skew import join_aggregate, keep_max_by


def get_distinct_logins(staging: DataFrame) -> DataFrame:
    """Return distinct ``user_id`` and ``login_date`` pairs from staging rows or a login slice."""
    logins = staging.select("user_id", F.col("last_login").alias("login_date"))
    return logins.filter(
        F.col("user_id").isNotNull() & F.col("login_date").isNotNull()
    ).distinct()


def lookup_current_keys(logins: DataFrame, dim: DataFrame) -> DataFrame:
    """Return one fact per distinct login and current member version, dropping unknown members."""
    versions = get_current_versions(dim).select("id", "user_id")
    return join_aggregate(versions, logins, ["user_id"]).select("id", "login_date")


def lookup_keys_as_of(logins: DataFrame, dim: DataFrame) -> DataFrame:
    """Add the surrogate key ``id`` valid on each login date, or null if there is none."""
    return join_periods_as_of(logins, build_timeline(dim))


def join_periods_as_of(
    logins: DataFrame,
    periods: DataFrame,
    value_column: str = "id",
    member: Sequence[str] = ("user_id",),
) -> DataFrame:
    """As-of join distinct logins to periods that do not overlap within a member.

    Logins and period starts are sorted together and the latest period is forward-filled, so the
    work per member scales with the sum of their row counts rather than the product. Each login
    gets its period's ``value_column``, or null if no period covers it.
    """
    period_starts = periods.select(
        *member,
        F.col("valid_from").alias("login_date"),
        F.struct(value_column, "valid_to").alias("period"),
    )
    is_login = F.col("period").isNull()
    running_window = (
        Window.partitionBy(*member)
        .orderBy("login_date", is_login)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_period = F.col("login_date") <= F.col("latest.valid_to")
    return (
        logins.unionByName(period_starts, allowMissingColumns=True)
        .withColumn("latest", F.last("period", ignorenulls=True).over(running_window))
        .filter(is_login)
        .select(
            *logins.columns,
            F.when(in_period, F.col("latest")[value_column]).alias(value_column),
        )
    )


def get_validity_periods(dim: DataFrame) -> DataFrame:
    """Return a dimension's validity periods, assuming its versions do not overlap."""
    return dim.withColumnsRenamed(
        {"effective_date": "valid_from", "expiration_date": "valid_to"}
    )


def find_rows_to_insert(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate ``source`` by key and return the rows whose key is not yet in ``target``."""
    return source.dropDuplicates(list(keys)).join(
        target.select(*keys), list(keys), "left_anti"
    )


def get_member_facts(facts: DataFrame, dim: DataFrame, *columns: str) -> DataFrame:
    """Return facts that match a member, with ``user_id`` and the given dimension columns."""
    versions = dim.filter(F.col("user_id").isNotNull()).select(
        "id", "user_id", *columns
    )
    return facts.join(versions, "id")


def get_member_logins(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Return one row per ``user_id`` and ``login_date``, deduplicated across versions."""
    return get_member_facts(facts, dim).select("user_id", "login_date").distinct()


def get_logins_with_country(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Like ``get_member_logins``, with the highest-id version's ``country`` (``''`` if null)."""
    with_country = get_member_facts(facts, dim, "country").withColumn(
        "country", empty_if_null("country")
    )
    return keep_max_by(with_country, ["user_id", "login_date"], by=["id"]).drop("id")


def get_latest_logins(
    facts: DataFrame, dim: DataFrame, until: date | None = None
) -> DataFrame:
    """Return each member's ``latest_login``, on or before ``until`` if given."""
    if until is not None:
        facts = facts.filter(F.col("login_date") <= until)
    per_version = facts.groupBy("id").agg(F.max("login_date").alias("login_date"))
    per_member = get_member_facts(per_version, dim).groupBy("user_id")
    return per_member.agg(F.max("login_date").alias("latest_login"))
