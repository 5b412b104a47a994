"""Backtest historical matches against the messages that members actually sent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lingomart.matching.recent import (
    DEFAULT_PARTNERS,
    build_daily_shortlists,
    build_language_periods,
    match_partners_by_day,
)
from lingomart.operators.facts import join_periods_as_of, get_member_logins
from lingomart.operators.skew import join_aggregate, disable_broadcast, salt_hot_keys
from lingomart.sources.scratch import materialize

_LANGUAGE_SET_COLUMNS = ("natives", "practises")


def backtest_matches(
    contacts: DataFrame, dim: DataFrame, facts: DataFrame, k: int = DEFAULT_PARTNERS
) -> DataFrame:
    """Compute contact counts and answer rates by week and ``fit`` (see ``classify_contacts``)."""
    week_start = F.date_sub("sent_date", F.weekday("sent_date")).alias("week_start")
    grouped = classify_contacts(contacts, dim, facts, k).groupBy(week_start, "fit")
    return grouped.agg(
        F.count("*").alias("n_contacts"),
        F.count("answered").alias("n_known"),
        F.count_if("answered").alias("n_answered"),
    ).withColumn("answer_rate", F.try_divide("n_answered", "n_known"))


def classify_contacts(
    contacts: DataFrame, dim: DataFrame, facts: DataFrame, k: int = DEFAULT_PARTNERS
) -> DataFrame:
    """Return one row per sender, receiver and date, with their ``fit`` as of the previous day.

    ``fit`` is the first category that applies: ``no_profile`` (either member had no profile),
    ``offered`` (the receiver was in the sender's top ``k``), ``candidate``, ``teacher`` (the
    languages match one way only) or ``no_fit``. ``answered`` is true if any of the contact's
    messages was answered, and null if it is unknown for all of them.
    """
    valid = contacts.filter(
        (F.col("sender_id") != F.col("receiver_id")) & F.isnotnull("sent_date")
    )
    grouped = valid.groupBy("sender_id", "receiver_id", "sent_date")
    deduped = materialize(grouped.agg(F.max("answered").alias("answered")), "contacts")

    periods = build_language_periods(dim)
    logins = get_member_logins(facts, dim)
    with_sender = materialize(
        _with_languages(deduped, periods, "sender", "receiver_id"), "contacts"
    )
    shortlists = build_daily_shortlists(_get_senders(with_sender), periods, logins, k)
    classified = materialize(
        _with_language_fit(with_sender, periods, shortlists), "contacts"
    )

    eligible = classified.filter("may_be_offered")
    sender_days = eligible.select("sender_id", "sent_date", "sender").distinct()
    matches = match_partners_by_day(
        _get_senders(sender_days), periods, logins, k, shortlists
    )
    offers = matches.groupBy("user_id", "day").agg(
        F.collect_list("partner_id").alias("offered")
    )
    offers = offers.select(
        F.col("user_id").alias("sender_id"),
        F.date_add("day", 1).alias("sent_date"),
        "offered",
    )
    with_offers = join_aggregate(
        eligible, disable_broadcast(offers), ["sender_id", "sent_date"], "left"
    )
    classified = with_offers.unionByName(
        classified.filter(~F.col("may_be_offered")), allowMissingColumns=True
    )
    was_offered = F.array_contains("offered", F.col("receiver_id"))
    fit = F.when(was_offered, "offered").otherwise(F.col("fit"))
    return classified.select(
        "sender_id", "receiver_id", "sent_date", "answered", fit.alias("fit")
    )


def _with_language_fit(
    contacts: DataFrame, periods: DataFrame, shortlists: DataFrame
) -> DataFrame:
    """Add the language-only ``fit`` and the ``may_be_offered`` flag.

    The flag is set if the receiver is a candidate on one of the previous day's shortlists. Only
    those contacts need ranking, so ``sender`` is set to null for the rest.
    """
    entries = shortlists.select(F.explode("offers.partner_id").alias("user_id"), "day")
    shortlist_days = entries.groupBy("user_id").agg(
        F.collect_set("day").alias("listed_on")
    )
    receivers = periods.join(
        disable_broadcast(shortlist_days), "user_id", "left"
    ).withColumn(
        "listed_on",
        F.filter(
            "listed_on", lambda day: day.between(F.col("valid_from"), F.col("valid_to"))
        ),
    )
    with_receiver = _with_languages(
        contacts, receivers, "receiver", "sender_id", "listed_on"
    )

    receiver_can_teach = F.arrays_overlap(
        _parse_language_set("sender.practises"), _parse_language_set("receiver.natives")
    )
    sender_can_teach = F.arrays_overlap(
        _parse_language_set("sender.natives"), _parse_language_set("receiver.practises")
    )
    language_fit = (
        F.when(F.isnull("sender") | F.isnull("receiver"), "no_profile")
        .when(~receiver_can_teach, "no_fit")
        .when(sender_can_teach, "candidate")
        .otherwise("teacher")
    )
    is_listed = F.array_contains(
        "receiver.listed_on", F.date_sub("sent_date", 1)
    ).eqNullSafe(True)
    return (
        with_receiver.withColumn("fit", language_fit)
        .withColumn("may_be_offered", (F.col("fit") == "candidate") & is_listed)
        .withColumn("sender", F.when(F.col("may_be_offered"), F.col("sender")))
        .drop("receiver")
    )


def _get_senders(contacts: DataFrame) -> DataFrame:
    """Return each contact's sender profile, if any, with ``day`` set to the day before sending."""
    return contacts.filter(F.isnotnull("sender")).select(
        F.col("sender_id").alias("user_id"),
        F.date_sub("sent_date", 1).alias("day"),
        *(
            _parse_language_set(f"sender.{name}").alias(name)
            for name in _LANGUAGE_SET_COLUMNS
        ),
    )


def _with_languages(
    contacts: DataFrame, periods: DataFrame, role: str, spread_by: str, *columns: str
) -> DataFrame:
    """Add a ``role`` struct with that member's languages and ``columns`` as of the previous day.

    The struct is null if no period covers that day. Language sets are stored as comma-separated
    strings because short arrays take far more space in a shuffle.
    """
    keyed = contacts.withColumnRenamed(f"{role}_id", "user_id")
    keyed = keyed.withColumn("login_date", F.date_sub("sent_date", 1)).drop("sent_date")
    language_strings = (
        F.array_join(name, ",").alias(name) for name in _LANGUAGE_SET_COLUMNS
    )
    languages = periods.withColumn(role, F.struct(*language_strings, *columns))
    salted, replicated = salt_hot_keys(keyed, languages, ["user_id"], spread_by)
    joined = join_periods_as_of(salted, replicated, role, member=["user_id", "_salt"])
    restored_columns = {
        f"{role}_id": F.col("user_id"),
        "sent_date": F.date_add("login_date", 1),
    }
    return joined.withColumns(restored_columns).select(*contacts.columns, role)


def _parse_language_set(column: str) -> Column:
    return F.array_remove(F.split(column, ","), "")
