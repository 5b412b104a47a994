import math
from collections import Counter
from itertools import accumulate, count
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F

from lingomart.llm import queries
from lingomart.llm.mixing import mix_sources, poisson_quantile, compute_repetition_rates
from tests.llm.support import (
    documents,
    uses_python_udf,
    table,
    with_conflicting_columns,
)
from tests.support.tables import to_dicts, to_sorted_tuples


def reference_quantile(probability, rate):
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return rate and next(
        k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability
    )


def test_poisson_quantile_matches_reference(spark):
    rates = (0.0, 0.01, 1.0, 7.5, 499.0, 501.0, 20_000.0)
    cases = [(p, rate) for p in (1e-9, 0.1, 0.5, 0.93, 1 - 1e-7) for rate in rates]
    df = table(spark, "p double, rate double", cases)
    result_df = df.withColumn("n", poisson_quantile(F.col("p"), F.col("rate")))
    assert to_sorted_tuples(result_df, "p", "rate", "n") == [
        (*case, reference_quantile(*case)) for case in cases
    ]


def test_poisson_sampling_matches_weights_and_shuffles_deterministically(spark):
    sources = ["big"] * 6000 + ["small"] * 1500 + [None] * 500 + ["unwanted"] * 2000
    docs_df = documents(
        spark, [(i, "text", None, source) for i, source in enumerate(sources)]
    )
    weights = {"big": 3, "small": 6, None: 1, "absent": 5}
    mixed = to_dicts(mix_sources(docs_df, weights))
    source_counts = Counter(row["source"] for row in mixed)
    assert source_counts == pytest.approx(
        {"big": 3000, "small": 6000, None: 1000}, rel=0.08
    )

    copy_counts = Counter(row["doc_id"] for row in mixed)
    small_source_copies = [copy_counts[doc_id] for doc_id in range(6000, 7500)]
    assert (mean(small_source_copies), variance(small_source_copies)) == pytest.approx(
        (4, 4), rel=0.12
    )
    expected = [
        (doc_id, n)
        for doc_id in sorted(copy_counts)
        for n in range(copy_counts[doc_id])
    ]
    assert to_sorted_tuples(mixed, "doc_id", "copy") == expected
    assert [row["shuffle_key"] for row in mixed] == sorted(
        row["shuffle_key"] for row in mixed
    )
    assert mean(row["source"] == "small" for row in mixed[:1000]) == pytest.approx(
        0.6, abs=0.06
    )
    assert to_dicts(mix_sources(docs_df.repartition(5), weights)) == mixed
    assert to_dicts(mix_sources(docs_df, weights, seed=1)) != mixed


def test_temperature_scaled_shares_use_character_counts(spark):
    rows = [(1, "x" * 900, None, "a"), (2, "x" * 99, None, "b"), (3, None, None, "b")]
    docs_df = documents(spark, rows)
    rates = to_sorted_tuples(
        compute_repetition_rates(docs_df, epochs=3), "source", "size", "share", "rate"
    )
    assert rates == [("a", 900, 0.75, 2.5), ("b", 100, 0.25, 7.5)]


def test_edge_cases_and_heavily_oversampled_source(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (4, "x" * 200_000, None, "long"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "copy", "_rate", "rate", "a.b"
    )
    mixed = to_dicts(
        mix_sources(docs_df, {None: 599, "long": 1}, epochs=1000, size=F.lit(1))
    )
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert 0 < copy_counts.pop(4) < 25
    assert copy_counts == pytest.approx(
        {1: 1198, 2: 1198, None: 1198, 3: 2396}, rel=0.12
    )
    assert sorted(row["copy"] for row in mixed if row["doc_id"] == 1) == list(
        range(copy_counts[1])
    )
    assert set(to_sorted_tuples(mixed, "doc_id", "text")) == {row[:2] for row in rows}
    assert set(to_sorted_tuples(mixed, "_rate", "rate", "a.b")) == {("mine",) * 3}


def test_query_preserves_corpus_size_without_python_udfs(spark, sample):
    mixed_df = queries.mixed_documents(spark, sample.path)
    assert mixed_df.count() == pytest.approx(len(sample.rows("documents")), rel=0.12)
    assert not uses_python_udf(mixed_df)


def test_empty_table(spark):
    assert mix_sources(documents(spark, [])).isEmpty()
