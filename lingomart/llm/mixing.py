"""Mix sources to target weights by Poisson replication, with built-in functions only."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lingomart.llm.columns import unique_column_name
from lingomart.operators.skew import join_lookup
from lingomart.sources.scratch import materialize

# The copies of one document are made by several tasks once its source is repeated this often.
COPIES_PER_TASK = 256

# Up to this mean, the probability of no copy at all does not underflow.
_SMALL_MEAN = 500


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Repeat documents so that each ``source`` has its target share, in a global random order.

    A document gets a Poisson number of copies whose mean is its source's rate; see
    ``repetition_rates`` for the parameters. The number depends only on ``seed``, ``doc_id`` and
    that rate, so retries and other partitionings give the same rows in the same order.

    Returns the columns of ``docs`` with ``copy`` (from 0) and ``shuffle_key``, sorted by the
    latter. Columns of these two names are replaced. A null source is a source like any other, a
    null id is seeded by its text, and repeated rows each get the same copies. Texts of any length,
    or none, pass unchanged. An empty table gives an empty result.
    """
    source, rate, count, first = (
        unique_column_name(docs, stem) for stem in ("source", "rate", "n", "at")
    )
    rates = compute_repetition_rates(docs, weights, temperature, epochs, size)
    lookup = rates.select(F.struct("source").alias(source), F.col("rate").alias(rate))
    rated = join_lookup(
        docs.withColumn(source, F.struct("source")), lookup, [source], "doc_id"
    )

    identity = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
    )
    uniform = F.shiftrightunsigned(identity, 11) / float(2**53)
    counted = rated.withColumn(count, poisson_quantile(uniform, F.col(rate)))

    last = F.col(count) - 1
    lots = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(COPIES_PER_TASK)))
    dealt = counted.withColumn(first, F.explode(lots))
    if not rates.filter(F.col("rate") > COPIES_PER_TASK).isEmpty():
        cores = docs.sparkSession.sparkContext.defaultParallelism
        dealt = dealt.repartition(cores, identity, first)
    lot = F.sequence(F.col(first), F.least(F.col(first) + COPIES_PER_TASK - 1, last))
    return (
        dealt.withColumn("copy", F.explode(lot))
        .drop(source, rate, count, first)
        .withColumn("shuffle_key", F.xxhash64(identity, "copy"))
        .orderBy("shuffle_key", "doc_id", "copy")
    )


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Per ``source``: its ``size``, its target ``share`` and the mean number of copies, ``rate``.

    Shares follow ``weights``, scaled to the sources that occur; a source that is not named gets
    none. Without ``weights`` they follow size to the power 1 / ``temperature``. The mix is expected
    to be ``epochs`` times as large as the corpus. ``size`` measures a document, by default in
    characters, and counts as 1 where it is less or null.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "Weights and epochs must be at least 0, and temperature above 0."
        )
    measure = F.greatest(F.length("text") if size is None else size, F.lit(1))
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sources = (
        docs.groupBy("source")
        .agg(F.sum(measure).alias("size"))
        .withColumn("weight", weight)
    )
    sources = materialize(sources, "sources")
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / F.col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """The least count whose cumulative Poisson probability is above ``probability``.

    The sum covers nine standard deviations on either side; what lies beyond is less than a double
    resolves. For large means its first term comes from Stirling's series.
    """
    reach = 9 * F.sqrt(mean) + 12
    low = F.when(mean > _SMALL_MEAN, F.floor(mean - reach)).otherwise(0)
    stirling = (
        low * F.log(mean / low) + low - F.log(2 * math.pi * low) / 2 - 1 / (12 * low)
    )
    first_term = F.exp(F.when(low > 0, stirling).otherwise(0) - mean)

    def state(term: Column, total: Column, count: Column) -> Column:
        return F.struct(term.alias("term"), total.alias("total"), count.alias("count"))

    def add_term(sums: Column, k: Column) -> Column:
        total = sums["total"] + sums["term"]
        count = F.when(total <= probability, k + 1).otherwise(sums["count"])
        return state(sums["term"] * mean / (k + 1), total, count)

    counts = F.sequence(low, F.ceil(mean + reach))
    return F.aggregate(counts, state(first_term, F.lit(0.0), low), add_term)["count"]


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    names = [name for name in weights if name is not None]
    table = F.map_from_arrays(
        F.lit(names).cast("array<string>"),
        F.lit([float(weights[name]) for name in names]).cast("array<double>"),
    )
    named = F.coalesce(F.try_element_at(table, F.col("source")), F.lit(0.0))
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(named)
