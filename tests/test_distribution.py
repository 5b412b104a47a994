"""Tests for distributed row numbering, skew joins, graph traversal and scratch storage."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lingomart.operators import skew
from lingomart.operators.graphs import connected_components, compute_hop_distances
from lingomart.operators.numbering import assign_ids, number_rows
from lingomart.sources.scratch import scratch_folder
from tests.support.tables import to_sorted_tuples


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 > 0, F.col("id") % 1000)
    return spark.range(30_000, numPartitions=12).select(
        F.col("id").alias("n"), key.alias("key")
    )


def test_ids_are_unique_and_independent_of_partitioning(skewed, configure):
    ids = dict(assign_ids(skewed, ["n"], after=500).select("n", "id").collect())
    assert len(set(ids.values())) == 30_000
    assert min(ids.values()) > 500
    configure({"spark.sql.shuffle.partitions": 3})
    repartitioned_df = skewed.repartition(5, "key")
    assert (
        dict(assign_ids(repartitioned_df, ["n"], after=500).select("n", "id").collect())
        == ids
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_row_numbers_are_consecutive_across_partitions(skewed, configure, within):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    counters = {}
    for row in (
        number_rows(skewed, [F.desc("n")], within).orderBy(F.desc("n")).collect()
    ):
        group = row.key if within else None
        counters[group] = counters.get(group, 0) + 1
        assert row.row_no == counters[group]
    assert sum(counters.values()) == 30_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_is_salted(
    spark, skewed, configure, monkeypatch, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    broadcast_join_df = skew.join_lookup(skewed, lookup_df, ["key"], "n", how)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    salted_join_df = skew.join_lookup(skewed, lookup_df, ["key"], "n", how)
    assert "Broadcast" in get_final_plan(broadcast_join_df)
    assert "Broadcast" not in get_final_plan(salted_join_df)
    expected = set(skewed.join(lookup_df, "key", how).collect())
    assert set(broadcast_join_df.collect()) == set(salted_join_df.collect()) == expected
    assert salted_join_df.count() == len(expected)


def test_join_aggregate_splits_skewed_partitions(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    joined_df = skew.join_aggregate(
        skewed, skewed.groupBy("key").count(), ["key"], "left"
    )
    assert "skew=true" in get_final_plan(joined_df)


def test_top_k_limit_is_applied_before_shuffle(skewed):
    plan = get_final_plan(skew.keep_top_k(skewed, ["key"], ["n"], 3))
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_connected_components_of_long_paths_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(1000, 1300)] + [(7, 7)]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    actual = sorted(map(tuple, connected_components(edges_df).collect()))
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_hop_distances_on_long_chain_with_cycle_and_multiple_sources(spark):
    successors = {n: n + 1 for n in range(300)}
    successors |= {300: 100, 400: 250, 500: 501, 501: 500, 600: None}
    nodes = pa.table(
        {
            "node": list(successors),
            "successor": list(successors.values()),
            "is_start": [node in (0, 400, 600) for node in successors],
        }
    )
    paths = [range(100), [400, *range(250, 301), *range(100, 250)], [600]]
    expected = {node: hops for path in paths for hops, node in enumerate(path)}
    assert (
        dict(compute_hop_distances(spark.createDataFrame(nodes)).collect()) == expected
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.conf, "get", lambda *_: str(tmp_path))
    assert scratch_folder(spark, "test").path.startswith(str(tmp_path))

    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(spark, "test")


def test_salted_join_distributes_hot_key_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, id, -1) AS key")
    joined_df = skew.join_salted(df, df.groupBy("key").count(), ["key"], spread_by="id")
    actual = to_sorted_tuples(
        joined_df.withColumn("task", F.spark_partition_id()), "id", "count", "task"
    )
    assert [row[:2] for row in actual] == [
        (n, 6000 if n % 3 else 1) for n in range(9000)
    ]
    assert len({partition_id for _, count, partition_id in actual if count > 1}) > 1
