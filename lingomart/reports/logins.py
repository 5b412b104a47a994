"""Reports on login facts. A member has at most one login per day across all profile versions."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lingomart.functions.dates import explode_date_range, week_start
from lingomart.matching.pairs import LANGUAGE_FIELDS, with_language_sets
from lingomart.operators.facts import (
    get_logins_with_country,
    get_member_facts,
    get_member_logins,
)
from lingomart.operators.history import get_current_profiles
from lingomart.operators.skew import join_aggregate
from lingomart.schemas import TRACKED_FIELDS

ACTIVITY_WINDOWS = (1, 7, 28)
GAP_PERCENTILES = (50, 90, 99)


def build_login_history(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Join each fact to its profile version and the member's current practising languages."""
    current_languages = get_current_profiles(dim, "practicing_language").select(
        "user_id", F.col("practicing_language").alias("practicing_now")
    )
    versions = join_aggregate(
        dim.select("id", "user_id", *TRACKED_FIELDS),
        current_languages,
        ["user_id"],
        "left",
    )
    return facts.join(versions, "id")


def count_logins_by_language(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Count the learners and native speakers who logged in, by day and language."""
    versions = with_language_sets(dim.select("id", "user_id", *LANGUAGE_FIELDS))
    roles = versions.withColumn(
        "lang", F.explode(F.array_union("natives", "practises"))
    ).withColumns(
        {
            "learns": F.array_contains("practises", F.col("lang")),
            "speaks": F.array_contains("natives", F.col("lang")),
        }
    )
    return (
        get_member_facts(facts, roles, "lang", "learns", "speaks")
        .groupBy("login_date", "lang", "user_id")
        .agg(F.max("learns").alias("learns"), F.max("speaks").alias("speaks"))
        .groupBy("login_date", "lang")
        .agg(
            F.count_if("learns").alias("n_learners"),
            F.count_if("speaks").alias("n_natives"),
        )
    )


def build_login_cube(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Count logins and distinct members by week and country. A null key marks a subtotal."""
    logins = get_logins_with_country(facts, dim).withColumn(
        "week_start", week_start("login_date")
    )
    cube = logins.cube("week_start", "country").agg(
        F.count("*").alias("n_logins"), F.count_distinct("user_id").alias("n_members")
    )
    # A cube over empty input has no grand total row, so add one with zero counts.
    zero_total = facts.sparkSession.sql("VALUES (NULL, NULL, 0, 0)")
    return (
        cube.union(zero_total)
        .groupBy("week_start", "country")
        .agg(F.sum("n_logins").alias("n_logins"), F.sum("n_members").alias("n_members"))
    )


def active_members(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active member counts, and new members per day.

    A login counts only until the member's next login, so each member is counted once per day and
    the distinct counts reduce to sums. Logins are pre-aggregated by date and ``reach`` (the number
    of days they count for) before being exploded to one row per day.
    """
    max_window_days = max(ACTIVITY_WINDOWS)
    days_until_next = F.datediff(
        F.lead("login_date").over(_login_window()), "login_date"
    )
    login_counts = (
        get_member_logins(facts, dim)
        .select(
            "login_date",
            F.least(days_until_next, F.lit(max_window_days)).alias("reach"),
            _days_since_previous().isNull().alias("is_first"),
        )
        .groupBy("login_date", "reach")
        .agg(F.count("*").alias("n_members"), F.count_if("is_first").alias("n_new"))
    )

    def sum_within_days(days: int, column: str) -> Column:
        return F.sum(F.when(F.col("age") < days, F.col(column)))

    daily_counts = (
        login_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
        )
        .groupBy(F.date_add("login_date", "age").alias("login_date"))
        .agg(
            *(
                sum_within_days(days, "n_members").alias(f"active_{days}d")
                for days in ACTIVITY_WINDOWS
            ),
            sum_within_days(1, "n_new").alias("n_new"),
        )
    )
    date_bounds = get_member_facts(facts, dim).agg(
        F.min("login_date").alias("first"), F.max("login_date").alias("last")
    )
    date_spine = date_bounds.select(
        explode_date_range("first", "last").alias("login_date")
    )
    return date_spine.join(daily_counts, "login_date", "left").fillna(0)


def compute_cohort_retention(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Compute weekly retention, with members grouped into cohorts by their first login week."""
    member_weeks = get_member_facts(facts, dim).select(
        "user_id", week_start("login_date").alias("week")
    )
    active_counts = (
        member_weeks.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", _weeks_since_cohort(F.col("week")).alias("week_no"))
        .count()
    )
    # The collected list stays small: a cohort has at most one entry per calendar week.
    cohorts = active_counts.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week_no", "count"))).alias(
            "by_week"
        )
    )
    week_numbers = F.sequence(F.lit(0), _weeks_since_cohort(F.col("last_week")))
    cohort_size = F.col("by_week")[0]
    n_active = F.coalesce(F.try_element_at("by_week", "week_no"), F.lit(0))
    return (
        cohorts.withColumn("last_week", member_weeks.agg(F.max("week")).scalar())
        .withColumn("week_no", F.explode(week_numbers))
        .select(
            "cohort_week",
            "week_no",
            cohort_size.alias("cohort_size"),
            n_active.alias("n_active"),
            (n_active / cohort_size).alias("retention"),
        )
    )


def login_streaks(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Summarize each member's streaks of consecutive login days and the gaps between them."""
    starts_streak = ~F.col("pause").eqNullSafe(0)
    streak_start = F.max(F.when(starts_streak, F.col("login_date"))).over(
        _login_window()
    )
    streak_length = F.datediff("login_date", "streak_start") + 1
    longest_then_earliest = F.struct(streak_length, -F.unix_date("streak_start"))
    return (
        get_member_logins(facts, dim)
        .withColumn("pause", _days_since_previous() - 1)
        .withColumn("streak_start", streak_start)
        .groupBy("user_id")
        .agg(
            F.min("login_date").alias("first_login"),
            F.max("login_date").alias("last_login"),
            F.count("*").alias("n_days"),
            F.count_if(starts_streak).alias("n_streaks"),
            F.max(streak_length).alias("longest_streak"),
            F.max_by("streak_start", longest_then_earliest).alias("longest_start"),
            F.coalesce(F.max("pause"), F.lit(0)).alias("longest_gap"),
        )
    )


def compute_login_gap_percentiles(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Compute percentiles of the days between a member's logins, by the later login's country.

    Gaps are whole days, so a histogram is both exact and smaller than a quantile sketch.
    """
    histogram = (
        get_logins_with_country(facts, dim)
        .select("country", _days_since_previous().alias("gap"))
        .filter(F.col("gap").isNotNull())
        .groupBy("country", "gap")
        .count()
    )
    country_window = Window.partitionBy("country")
    cumulative = histogram.withColumns(
        {
            "n_gaps": F.sum("count").over(country_window),
            "n_up_to": F.sum("count").over(country_window.orderBy("gap")),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = F.col("n_up_to") * 100 >= F.col("n_gaps") * percent
        return F.min(F.when(meets_threshold, F.col("gap"))).alias(f"p{percent}")

    return cumulative.groupBy("country", "n_gaps").agg(
        *map(percentile, GAP_PERCENTILES)
    )


def _login_window() -> WindowSpec:
    return Window.partitionBy("user_id").orderBy("login_date")


def _days_since_previous() -> Column:
    return F.datediff("login_date", F.lag("login_date").over(_login_window()))


def _weeks_since_cohort(week: Column) -> Column:
    return (F.datediff(week, "cohort_week") / 7).cast("int")
