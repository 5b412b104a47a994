"""Rank candidates by the word overlap between their profile descriptions."""

import logging
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lingomart.functions.text import empty_if_null
from lingomart.matching.pairs import (
    LANGUAGE_PAIR_KEY,
    as_offers,
    as_seekers,
    get_current_members,
    rank_partners,
)
from lingomart.matching.recent import DEFAULT_PARTNERS
from lingomart.operators.skew import Lookup, join_lookup, keep_top_k
from lingomart.session import lent_settings
from lingomart.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Words used by more than 1 / COMMON_WORD_RATIO of members are treated as stop words.
COMMON_WORD_RATIO = 20

# Target number of seekers per salt bucket of a topic, and of rows per cogroup task.
_SEEKERS_PER_BUCKET = 2048
_ROWS_PER_GROUP = 100_000
# Maximum number of (word, offer) matrix cells that a task processes in one batch.
_CELLS_PER_STEP = 2**24
# For limits up to this threshold, Spark applies top-k within each task before the shuffle.
_WINDOW_GROUP_LIMIT_CONFIG = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_interests(members: DataFrame) -> DataFrame:
    """Replace ``description`` with ``words``: its distinct lowercase tokens, minus stop words."""
    tokens = F.regexp_extract_all(
        F.lower(empty_if_null("description")), F.lit(r"\p{L}+"), 0
    )
    tokenized = materialize(
        members.withColumn("words", F.array_distinct(tokens)).drop("description"),
        "words",
    )
    # The collected list is bounded by COMMON_WORD_RATIO times the average words per description.
    stop_words = (
        tokenized.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .filter(F.col("count") * COMMON_WORD_RATIO > tokenized.count())
        .agg(F.collect_list("word"))
    )
    keywords = F.array_except("words", stop_words.scalar())
    return materialize(
        tokenized.withColumn("words", keywords), "words", spread_by="user_id"
    )


def match_by_interests(
    dim: DataFrame,
    k: int = DEFAULT_PARTNERS,
    list_size: int = 200,
    min_share: float = 0.95,
    sample_size: int = 300,
) -> DataFrame:
    """Return up to ``k`` candidates per member, ranked by the Jaccard similarity of their words.

    A *topic* is a blocking key made of a language pair and a word. For a given word overlap,
    shorter descriptions are more similar, so a member's full description is compared with the
    ``list_size`` shortest in each of their topics. Similarities are exact, but a better
    candidate who is on none of these shortlists can be missed.

    The loss depends on the data, so it is estimated by comparing ``sample_size`` members with all
    their candidates. Shortlists grow until the sample reaches ``min_share`` of its exact top-k
    similarity sum.
    """
    members = with_interests(get_current_members(dim, "description"))
    members = members.withColumn(
        "words", F.transform("words", lambda word: F.xxhash64(word))
    )
    member_words = members.withColumns(
        {"n_words": F.size("words"), "word": F.explode("words")}
    )
    topic = F.xxhash64(*LANGUAGE_PAIR_KEY, "word").alias("topic")
    seekers = as_seekers(member_words).select(topic, "user_id", "word", "n_words")
    offers = as_offers(member_words).select(
        topic, F.col("partner_id").alias("user_id"), "n_words"
    )

    topic_roles = seekers.select("topic", F.lit(True).alias("seeks"))
    topic_roles = topic_roles.union(offers.select("topic", F.lit(False))).groupBy(
        "topic"
    )
    is_seeker = F.col("seeks")
    topics = topic_roles.agg(
        F.count_if(is_seeker).alias("n_seekers"),
        F.count_if(~is_seeker).alias("n_offers"),
    )
    topics = materialize(topics.filter("n_seekers > 0 AND n_offers > 0"), "topics")
    max_offers = topics.agg(F.max("n_offers")).first()[0] or 0
    while True:
        with lent_settings(
            dim.sparkSession, {_WINDOW_GROUP_LIMIT_CONFIG: str(max(list_size, k))}
        ):
            order = ["n_words", F.xxhash64("topic", "user_id")]
            shortlists = materialize(
                keep_top_k(offers, ["topic"], order, list_size), "lists"
            )
        matches = materialize(
            _top_k_by_similarity(
                _compare_topics(members, topics, seekers, shortlists, k), k
            ),
            "found",
        )
        if list_size >= max_offers:
            return matches
        recall = _estimate_recall(matches, seekers, offers, k, sample_size)
        logger.info(
            "Lists of %d texts reach %.3f of the best similarities.", list_size, recall
        )
        if recall >= min_share:
            return matches
        list_size *= 4


def _compare_topics(
    members: DataFrame,
    topics: DataFrame,
    seekers: DataFrame,
    shortlists: DataFrame,
    k: int,
) -> DataFrame:
    """Score pairs per topic, salting the seekers and replicating the shortlist to every bucket."""
    bucket_counts = Lookup(
        topics.selectExpr("topic", f"ceil(n_seekers / {_SEEKERS_PER_BUCKET}) AS n_lots")
    )
    n_rows = (topics.agg(F.sum("n_seekers")).first()[0] or 0) + shortlists.count()
    n_groups = max(
        members.sparkSession.sparkContext.defaultParallelism, n_rows // _ROWS_PER_GROUP
    )

    def salt_and_group(rows: DataFrame, salt_expr: str) -> GroupedData:
        """Hash salted topics into groups, sending a member's words once to each of their groups."""
        salted = bucket_counts.join(rows, ["topic"], spread_by="user_id").withColumn(
            "lot", F.expr(salt_expr)
        )
        group = F.pmod(F.xxhash64("topic", "lot"), F.lit(n_groups)).alias("group")
        member_topics = salted.groupBy("user_id", group).agg(
            F.collect_set("topic").alias("topics")
        )
        return member_topics.join(
            members.select("user_id", "words"), "user_id"
        ).groupBy("group")

    seeker_groups = salt_and_group(seekers, "pmod(xxhash64(user_id), n_lots)")
    offer_groups = salt_and_group(shortlists, "explode(sequence(0, n_lots - 1))")
    schema = "user_id long, partner_id long, similarity double"
    return seeker_groups.cogroup(offer_groups).applyInArrow(
        lambda left, right: _find_most_similar(left, right, k), schema
    )


def _top_k_by_similarity(pairs: DataFrame, k: int) -> DataFrame:
    return rank_partners(pairs, [F.desc("similarity"), "partner_id"], k, ["similarity"])


def _estimate_recall(
    matches: DataFrame, seekers: DataFrame, offers: DataFrame, k: int, sample_size: int
) -> float:
    sample = (
        seekers.select("user_id")
        .distinct()
        .orderBy(F.xxhash64("user_id"))
        .head(sample_size)
    )
    is_sampled = F.col("user_id").isin([row.user_id for row in sample])
    candidates = offers.toDF("topic", "partner_id", "n_theirs")
    pairs = join_lookup(
        candidates, seekers.filter(is_sampled), ["topic"], spread_by="partner_id"
    )
    n_shared = F.count_distinct("word")
    similarity = (n_shared / (F.col("n_words") + F.col("n_theirs") - n_shared)).alias(
        "similarity"
    )
    exact_matches = _top_k_by_similarity(
        pairs.groupBy("user_id", "partner_id", "n_words", "n_theirs").agg(similarity), k
    )
    approx_sum, exact_sum = (
        df.agg(F.sum("similarity")).first()[0]
        for df in (matches.filter(is_sampled), exact_matches)
    )
    return (approx_sum or 0) / exact_sum if exact_sum else 1.0


def _find_most_similar(seekers: pa.Table, offers: pa.Table, k: int) -> pa.Table:
    """Return each seeker's ``k`` most similar shortlisted offers per topic and batch."""
    columns = ["user_id", "partner_id", "similarity"]
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    seeker_texts = _Texts(seekers)
    offer_texts = _Texts(offers.sort_by("user_id"))
    for topic, seeker_rows in seeker_texts.by_topic.items():
        offer_rows = offer_texts.by_topic[topic]
        batch_size = max(
            1,
            _CELLS_PER_STEP
            // (
                seeker_texts.sizes[seeker_rows].sum()
                + offer_texts.sizes[offer_rows].sum()
            ),
        )
        for batch in np.split(
            offer_rows, range(batch_size, len(offer_rows), batch_size)
        ):
            n_shared = seeker_texts.shared_words(seeker_rows, offer_texts, batch)
            similarity = n_shared / (
                seeker_texts.sizes[seeker_rows, None]
                + offer_texts.sizes[batch]
                - n_shared
            )
            similarity[
                seeker_texts.ids[seeker_rows, None] == offer_texts.ids[batch]
            ] = 0
            for _ in range(min(k, len(batch))):
                best_idx = np.arange(len(seeker_rows)), similarity.argmax(axis=1)
                results.append(
                    (
                        seeker_texts.ids[seeker_rows],
                        offer_texts.ids[batch[best_idx[1]]],
                        similarity[best_idx],
                    )
                )
                similarity[best_idx] = 0
    pairs = pa.table(list(map(np.concatenate, zip(*results))), columns)
    return pairs.filter(pc.field("similarity") > 0)


class _Texts:
    """Tokenized descriptions for one side of a cogroup, with an inverted index by topic."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids = rows["user_id"].to_numpy()
        self.sizes = pc.list_value_length(rows["words"]).to_numpy()
        self._words = [words.values.to_numpy() for words in rows["words"]]
        by_topic = defaultdict(list)
        for row, topics in enumerate(rows["topics"].to_pylist()):
            for topic in topics:
                by_topic[topic].append(row)
        self.by_topic = {
            topic: np.array(indices) for topic, indices in by_topic.items()
        }

    def shared_words(
        self, rows: np.ndarray, other: "_Texts", other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the matrix of shared word counts between ``rows`` and ``other_rows``."""
        vocabulary, word_idx = np.unique(
            other.all_words(other_rows), return_inverse=True
        )
        term_doc_matrix = np.zeros((len(vocabulary) + 1, len(other_rows)), np.uint8)
        term_doc_matrix[
            word_idx, np.arange(len(other_rows)).repeat(other.sizes[other_rows])
        ] = 1
        query_words = self.all_words(rows)
        word_idx = np.searchsorted(vocabulary, query_words)
        word_idx[vocabulary.take(word_idx, mode="clip") != query_words] = len(
            vocabulary
        )
        offsets = self.sizes[rows].cumsum() - self.sizes[rows]
        return np.add.reduceat(term_doc_matrix[word_idx], offsets, dtype=np.int32)

    def all_words(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([self._words[row] for row in rows])
