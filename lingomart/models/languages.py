"""Infer members' native languages and recommend languages to learn next."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lingomart.functions.text import empty_if_null
from lingomart.matching.pairs import (
    LANGUAGE_FIELDS,
    get_current_members,
    with_language_sets,
)
from lingomart.models.naive_bayes import cues, predict_top_labels
from lingomart.operators.history import get_profiles_as_of
from lingomart.operators.skew import join_lookup, keep_top_k


def infer_native_languages(dim: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Predict a native language from a member's country and the languages they practise.

    Predictions cover members with no native language listed, plus the ``held_out`` evaluation
    set: members whose ``user_id`` is a multiple of ``hold_out_every``.
    """
    members = _get_members_with_country(dim).withColumn(
        "cues", cues(country=F.array("country"), practises=F.col("practises"))
    )
    is_training = _is_training_member(hold_out_every)
    train_df = members.filter(is_training).withColumn("labels", F.col("natives"))
    inference_df = members.filter(~is_training).withColumn(
        "ruled_out", F.col("practises")
    )
    return predict_top_labels(train_df, inference_df, k=1).select(
        "user_id",
        (F.size("natives") > 0).alias("held_out"),
        F.col("label").alias("predicted"),
    )


def native_language_report(
    predictions: DataFrame, dim: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Report holdout accuracy against a baseline of each country's most common native language."""
    members = _get_members_with_country(dim)
    language_counts = (
        members.filter(_is_training_member(hold_out_every))
        .select("country", F.explode("natives").alias("baseline"))
        .groupBy("country", "baseline")
        .count()
    )
    most_common = keep_top_k(
        language_counts, ["country"], [F.desc("count"), "baseline"], 1
    )
    held_out = predictions.filter("held_out").join(members, "user_id")

    def accuracy(prediction_col: str) -> Column:
        return F.avg(
            F.array_contains("natives", F.col(prediction_col))
            .eqNullSafe(True)
            .cast("int")
        )

    return join_lookup(
        held_out, most_common, ["country"], spread_by="user_id", how="left"
    ).agg(
        F.count("*").alias("n_held_out"),
        accuracy("predicted").alias("accuracy"),
        accuracy("baseline").alias("baseline_accuracy"),
    )


def recommend_languages(dim: DataFrame, day: date, k: int = 3) -> DataFrame:
    """Recommend ``k`` new languages per member, training and scoring on profiles as of ``day``.

    Native languages are the features, since they largely determine what members practise.
    """
    members = _get_members_as_of(dim, day).withColumn(
        "cues", cues(speaks=F.col("natives"))
    )
    train_df = members.withColumn("labels", F.col("practises"))
    ranked = predict_top_labels(
        train_df, members.withColumnRenamed("listed", "ruled_out"), k
    )
    return ranked.filter(~F.array_contains("ruled_out", F.col("label"))).select(
        "user_id", F.col("rank").alias("lang_rank"), F.col("label").alias("lang")
    )


def recommendation_report(
    recommendations: DataFrame, dim: DataFrame, day: date, k: int = 3
) -> DataFrame:
    """Report hits among members who added a practised language since ``day``, against a
    baseline of recommending the most practised languages."""
    members = _get_members_as_of(dim, day)
    max_listed = members.agg(F.max(F.size("listed"))).collect()[0][0] or 0
    popular_languages = (
        members.select(F.explode("practises").alias("lang"))
        .groupBy("lang")
        .agg((-F.count("*")).alias("rarity"))
        .orderBy("rarity", "lang")
        .limit(k + max_listed)
        .agg(F.sort_array(F.collect_list(F.struct("rarity", "lang"))).getField("lang"))
    )
    current_members = get_current_members(dim).select(
        "user_id", F.col("practises").alias("practises_now")
    )
    suggested = recommendations.groupBy("user_id").agg(
        F.collect_list("lang").alias("suggested")
    )
    added_languages = F.array_except("practises_now", "listed")
    return (
        members.join(current_members, "user_id")
        .filter(F.size(added_languages) > 0)
        .join(suggested, "user_id", "left")
        .withColumn(
            "baseline",
            F.slice(F.array_except(popular_languages.scalar(), "listed"), 1, k),
        )
        .agg(
            F.count("*").alias("n_tested"),
            F.count_if(F.arrays_overlap(added_languages, "suggested")).alias("hits"),
            F.count_if(F.arrays_overlap(added_languages, "baseline")).alias(
                "baseline_hits"
            ),
        )
    )


def _get_members_with_country(dim: DataFrame) -> DataFrame:
    return get_current_members(dim, "country").withColumn(
        "country", empty_if_null("country")
    )


def _is_training_member(hold_out_every: int) -> Column:
    return (F.size("natives") > 0) & (F.col("user_id") % hold_out_every != 0)


def _get_members_as_of(dim: DataFrame, day: date) -> DataFrame:
    members = with_language_sets(get_profiles_as_of(dim, day, *LANGUAGE_FIELDS))
    return members.withColumn("listed", F.array_union("natives", "practises"))
