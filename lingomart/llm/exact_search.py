"""Exact top-k search by inner product, with a ball tree per shard."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lingomart.llm.ball_tree import ShardSearch
from lingomart.llm.vectors import as_matrices, get_valid_vectors
from lingomart.operators.skew import keep_top_k
from lingomart.sources.scratch import materialize
from lingomart.sources.tables import empty_table

SHARD_ROWS = 32_768
BLOCK_QUERIES = 16_384

# The cumulative number of shards searched grows by this factor with each wave.
_WAVE_GROWTH = 8
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def find_top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
    quantized to floor(``scale`` * x), so scores are exact integers, clamped to the int64 range.
    Ties are broken by the smaller id, and a vector with the same id as the query is excluded.

    Each task searches one shard of about ``shard_rows`` vectors for one block of about
    ``block_queries`` queries. Both are hash-partitioned by id, so duplicate vectors cause no skew.
    Shards are searched in waves of increasing size, and each wave uses the kth best scores from
    all earlier waves as its initial pruning thresholds.

    Rows with a null id, a null vector or a null or non-finite component are dropped, and rows are
    deduplicated by id. Short vectors are zero-padded. A query with fewer than ``k`` candidates
    returns all of them, and empty input returns no rows.
    """
    spark = vectors.sparkSession
    points = materialize(_quantize_vectors(vectors, scale), "points")
    query_vectors = materialize(
        _quantize_vectors(queries, scale).toDF("query_id", "query"), "queries"
    )
    n_shards = max(
        spark.sparkContext.defaultParallelism, points.count() // shard_rows + 1
    )
    n_blocks = query_vectors.count() // block_queries + 1

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = [[], [], []]
        if shard.num_rows and block.num_rows:
            point_matrix, query_matrix = as_matrices(shard["embedding"], block["query"])
            min_scores = block["floor"].fill_null(-(2**63)).to_numpy()
            searcher = ShardSearch(
                block["query_id"].to_numpy(), query_matrix, min_scores, k
            )
            hits = searcher.run(shard["vec_id"].to_numpy(), point_matrix)
        return pa.table(
            [pa.array(x, pa.int64()) for x in hits], ["query_id", "vec_id", "score"]
        )

    shards = points.withColumn("shard", _hash_bucket("vec_id", n_shards))
    blocks = query_vectors.withColumn("block", _hash_bucket("query_id", n_blocks))
    top_k = empty_table(spark, StructType.fromDDL(f"{_HIT_SCHEMA}, rank int"))
    start, stop = 0, 1
    while start < n_shards:
        min_scores = top_k.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        wave_points = shards.filter(F.col("shard").between(start, stop - 1))
        grouped_points = wave_points.withColumn(
            "block", _explode_range(0, n_blocks)
        ).groupBy("shard", "block")
        wave_queries = blocks.join(min_scores, "query_id", "left").withColumn(
            "shard", _explode_range(start, stop)
        )
        hits = grouped_points.cogroup(
            wave_queries.groupBy("shard", "block")
        ).applyInArrow(search, _HIT_SCHEMA)
        merged = top_k.drop("rank").union(hits)
        top_k = materialize(
            keep_top_k(merged, ["query_id"], [F.desc("score"), "vec_id"], k), "best"
        )
        start = stop
        stop = min(stop * _WAVE_GROWTH, n_shards)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return get_valid_vectors(vectors).withColumn("embedding", quantized)


def _hash_bucket(column: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_buckets)).cast("int")


def _explode_range(start: int, stop: int) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(stop - 1)))
