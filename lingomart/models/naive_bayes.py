"""Naive Bayes over string features, implemented with aggregations and joins.

Languages are entered as free text, so neither labels nor features have a fixed vocabulary. The
model is therefore a sparse table, whereas MLlib would hold a dense label-feature matrix in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lingomart.operators.skew import join_lookup, keep_top_k
from lingomart.sources.scratch import materialize

# Pseudo-count added to each feature, distributed across labels in proportion to their priors.
SMOOTHING = 20.0

# Constant feature added to every example. Its counts give the label priors.
_BIAS_FEATURE = ""


def cues(**sources: Column) -> Column:
    """Concatenate string arrays into one feature array, prefixing values with their source name."""

    def add_prefix(name: str, values: Column) -> Column:
        return F.transform(values, lambda value: F.concat(F.lit(f"{name}:"), value))

    return F.concat(*(add_prefix(name, values) for name, values in sources.items()))


def predict_top_labels(
    train_df: DataFrame, inference_df: DataFrame, k: int
) -> DataFrame:
    """Train on ``train_df`` and rank the ``k`` most likely labels for each ``inference_df`` row.

    Training rows need the arrays ``cues`` (features) and ``labels``. Inference rows need
    ``user_id``, ``cues`` and the array ``ruled_out``, whose labels rank last. Adds ``rank`` and
    ``label``.
    """
    exploded_features = F.explode(F.array_append("cues", _BIAS_FEATURE))
    counts = materialize(
        train_df.withColumn("cue", exploded_features)
        .withColumn("label", F.explode("labels"))
        .groupBy("cue", "label")
        .count(),
        "counts",
    )
    input_key = ("cues", "ruled_out")
    distinct_inputs = materialize(
        inference_df.select(*input_key).distinct(), "kinds", spread_by="ruled_out"
    )
    max_ruled_out = distinct_inputs.agg(F.max(F.size("ruled_out"))).collect()[0][0] or 0

    weights = _compute_feature_weights(counts, n_fallbacks=k + max_ruled_out)
    scores = (
        join_lookup(
            distinct_inputs.withColumn("cue", exploded_features),
            weights,
            ["cue"],
            spread_by="cues",
        )
        .groupBy(*input_key, "label")
        .agg((F.log(F.max("prior")) + F.sum("evidence")).alias("score"))
    )
    order = [F.array_contains("ruled_out", F.col("label")), F.desc("score"), "label"]
    ranked = keep_top_k(scores, input_key, order, k).drop("score")
    return join_lookup(inference_df, ranked, input_key, spread_by="user_id", how="left")


def _compute_feature_weights(counts: DataFrame, n_fallbacks: int) -> DataFrame:
    """Compute each feature's log-likelihood per label, relative to a label never seen with it.

    The result is stored in ``evidence``. A label never seen with any of a row's features is scored
    by its prior alone, so only the ``n_fallbacks`` most frequent labels are needed as fallbacks.
    """
    label_counts = counts.filter(F.col("cue") == _BIAS_FEATURE)
    n_labelled = label_counts.agg(F.sum("count")).scalar()
    priors = label_counts.select("label", (F.col("count") / n_labelled).alias("prior"))
    # Decimal sums are order-independent, so ties do not depend on partitioning.
    evidence = F.log1p(F.col("count") / (SMOOTHING * F.col("prior"))).cast(
        "decimal(8,6)"
    )
    feature_counts = counts.filter(F.col("cue") != _BIAS_FEATURE).join(priors, "label")
    fallbacks = priors.orderBy(F.desc("prior"), "label").limit(n_fallbacks)
    return feature_counts.select(
        "cue", "label", "prior", evidence.alias("evidence")
    ).union(
        fallbacks.select(
            F.lit(_BIAS_FEATURE), "label", "prior", F.lit(0).cast("decimal(8,6)")
        )
    )
