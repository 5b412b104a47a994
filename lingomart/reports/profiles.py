"""Reports on how member profiles change over time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lingomart.functions.dates import explode_date_range
from lingomart.functions.languages import language_set
from lingomart.operators.history import dedupe_versions, version_window, build_timeline
from lingomart.operators.scd import comparison_key, is_valid_on
from lingomart.schemas import CARRIED_FIELDS, TRACKED_FIELDS


def build_change_log(dim: DataFrame) -> DataFrame:
    """Return one row per tracked field change, with both values and the old value's duration."""
    profile = comparison_key(TRACKED_FIELDS)
    transitions = dedupe_versions(dim, *TRACKED_FIELDS).select(
        "user_id",
        F.col("effective_date").alias("changed_date"),
        F.first("effective_date").over(version_window()).alias("first_date"),
        F.lag(profile).over(version_window()).alias("old"),
        profile.alias("new"),
    )
    field_structs = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col("old")[name].alias("old_value"),
            F.col("new")[name].alias("new_value"),
        )
        for name in TRACKED_FIELDS
    ]
    field_window = Window.partitionBy("user_id", "field_name").orderBy("changed_date")
    old_value_start = F.coalesce(F.lag("changed_date").over(field_window), "first_date")
    return (
        transitions.select(
            "user_id", "changed_date", "first_date", F.inline(F.array(*field_structs))
        )
        .filter(F.col("old_value") != F.col("new_value"))
        .withColumn("days_held", F.datediff("changed_date", old_value_start))
        .drop("first_date")
    )


def diff_snapshots(dim: DataFrame, old_date: date, new_date: date) -> DataFrame:
    """Return the members who were added, changed or lost between two snapshot dates."""
    fields = (*TRACKED_FIELDS, *CARRIED_FIELDS)

    def profile_as_of(day: date) -> Column:
        return F.max(
            F.when(
                is_valid_on(day),
                F.struct("id", comparison_key(fields).alias("profile")),
            )
        )

    members = (
        dim.filter(
            F.col("user_id").isNotNull()
            & (is_valid_on(old_date) | is_valid_on(new_date))
        )
        .groupBy("user_id")
        .agg(profile_as_of(old_date).alias("old"), profile_as_of(new_date).alias("new"))
    )
    old = F.col("old.profile")
    new = F.col("new.profile")
    status = (
        F.when(old.isNull(), "added").when(new.isNull(), "lost").otherwise("changed")
    )
    changed_fields = F.concat_ws(
        ",", *(F.when(old[name] != new[name], name) for name in fields)
    )
    return members.filter(~old.eqNullSafe(new)).select(
        "user_id",
        status.alias("status"),
        F.col("old.id").alias("old_id"),
        F.col("new.id").alias("new_id"),
        F.when(status == "changed", changed_fields).alias("changed_fields"),
    )


def summarize_language_switches(dim: DataFrame) -> DataFrame:
    """Count switches between practised languages and compute the mean days before switching."""
    languages = F.col("languages")
    empty_array = F.array()
    transitions = (
        dedupe_versions(dim, "practicing_language")
        .withColumn("languages", language_set("practicing_language"))
        .withColumns(
            {
                "before": F.coalesce(
                    F.lag(languages).over(version_window()), empty_array
                ),
                "after": F.lead(languages).over(version_window()),
                "next_date": F.lead("effective_date").over(version_window()),
            }
        )
    )
    start_date = F.when(
        ~F.array_contains("before", F.col("from_lang")), F.col("effective_date")
    )
    language_window = Window.partitionBy("user_id", "from_lang").orderBy(
        "effective_date"
    )
    return (
        transitions.withColumn("from_lang", F.explode(languages))
        .withColumn(
            "days", F.datediff("next_date", F.max(start_date).over(language_window))
        )
        .filter(~F.array_contains("after", F.col("from_lang")))
        .withColumn("to_lang", F.explode(F.array_except("after", languages)))
        .groupBy("from_lang", "to_lang")
        .agg(
            F.count("*").alias("n_switches"),
            F.count_distinct("user_id").alias("n_members"),
            F.avg("days").alias("mean_days"),
        )
    )


def count_daily_learners(dim: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count the total and new learners of each language per day.

    Only days on which a count changes are shuffled; a running sum fills in the days between.
    """
    member_window = Window.partitionBy("user_id").orderBy("valid_from")
    is_contiguous = F.datediff("valid_from", F.lag("valid_to").over(member_window)) == 1
    periods = (
        build_timeline(dim, "practicing_language")
        .withColumn("languages", language_set("practicing_language"))
        .withColumn(
            "day_before", F.when(is_contiguous, F.lag("languages").over(member_window))
        )
        .filter((F.col("valid_from") <= end_date) & (F.col("valid_to") >= start_date))
    )
    is_continuing = F.array_contains("day_before", F.col("lang")).eqNullSafe(True)
    boundaries = F.array(
        F.greatest("valid_from", F.lit(start_date)),
        F.date_add(F.least("valid_to", F.lit(end_date)), 1),
    )
    is_start = F.col("edge") == 0
    deltas = (
        periods.withColumn("lang", F.explode("languages"))
        .select("*", F.posexplode(boundaries).alias("edge", "day"))
        .groupBy("lang", "day")
        .agg(
            F.sum(F.when(is_start, 1).otherwise(-1)).alias("change"),
            F.count_if(
                is_start & ~is_continuing & (F.col("valid_from") >= start_date)
            ).alias("n_started"),
        )
    )
    language_window = Window.partitionBy("lang").orderBy("day")
    running_totals = deltas.withColumns(
        {
            "n_learners": F.sum("change").over(language_window),
            "until": F.date_sub(F.lead("day").over(language_window), 1),
        }
    )
    n_started = F.when(F.col("as_of") == F.col("day"), F.col("n_started")).otherwise(0)
    return (
        running_totals.filter(F.col("n_learners") > 0)
        .withColumn("as_of", explode_date_range("day", "until"))
        .select("as_of", "lang", "n_learners", n_started.alias("n_started"))
    )
