"""Approximate nearest neighbour (ANN) search using greedy traversal of a neighbour graph.

Each query block is cogrouped with each graph shard. Within a task, every query runs a beam search
that tracks the nearest nodes visited. Only the top hits are emitted and merged across shards.
"""

import logging
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lingomart.llm.nn_descent import (
    NeighbourGraph,
    build_graph,
    get_nonzero_vectors,
    plan_shard_waves,
)
from lingomart.llm.vectors import as_matrices
from lingomart.operators.skew import join_salted, keep_top_k
from lingomart.session import SHUFFLE_CLEANUP_SETTINGS, lent_settings
from lingomart.sources.scratch import materialize

log = logging.getLogger(__name__)

BEAM_WIDTH = 320

_N_ENTRY_POINTS = 32
_HIT_SCHEMA = "query_id long, node long, first_id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = BEAM_WIDTH,
    min_recall: float = 0.92,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    Euclidean distance, ties are broken by the smaller id, and a vector with the same id as the
    query is excluded. While ``measure_recall`` is below ``min_recall``, the search is retried with
    double the beam width, so recall does not degrade as the table grows.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped, and
    rows are deduplicated by id. Short vectors are zero-padded. A query with fewer than ``k``
    candidates returns all of them, and empty input returns no rows.
    """
    graph = build_graph(vectors)
    while True:
        neighbours = search_graph(graph, queries, k, beam_width)
        recall = measure_recall(graph, queries, neighbours, k)
        log.info("A beam of %d finds %.3f of the true neighbours.", beam_width, recall)
        if recall >= min_recall or beam_width >= graph.n_nodes:
            return neighbours
        beam_width *= 2


def search_graph(
    graph: NeighbourGraph, queries: DataFrame, k: int = 10, beam_width: int = BEAM_WIDTH
) -> DataFrame:
    """Run one search pass until every beam node is expanded. See ``find_nearest_neighbours``."""
    spark = queries.sparkSession
    width = max(beam_width, k + 1)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k + 1, width)

    def keep_top_hits(hits: DataFrame) -> DataFrame:
        return keep_top_k(hits, ["query_id"], ["score", "first_id"], k + 1).drop("rank")

    with lent_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        query_vectors = materialize(get_nonzero_vectors(queries), "queries")
        blocks = range(query_vectors.count() // graph.capacity + 1)
        query_vectors = query_vectors.withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), F.lit(len(blocks)))
        )
        wave_hits = []
        for wave in plan_shard_waves(
            graph.n_shards, spark.sparkContext.defaultParallelism, len(blocks)
        ):
            shards = graph.nodes.filter(F.col("shard").between(wave[0], wave[-1]))
            grouped_nodes = _group_by_task(
                shards.withColumn("block", _explode_range(blocks)), wave, blocks
            )
            grouped_queries = _group_by_task(
                query_vectors.withColumn("shard", _explode_range(wave)), wave, blocks
            )
            hits = grouped_nodes.cogroup(grouped_queries).applyInArrow(
                search, _HIT_SCHEMA
            )
            wave_hits.append(materialize(keep_top_hits(hits), "hits"))
        nodes = keep_top_hits(reduce(DataFrame.union, wave_hits))
        return materialize(_rank_node_vectors(graph, nodes, k), "neighbours")


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    neighbours: DataFrame,
    k: int,
    sample_size: int = 200,
) -> float:
    """Estimate recall@k of ``neighbours`` using brute-force search on ``sample_size`` queries.

    A vector at the same distance as the true kth neighbour counts as a hit.
    """
    sample = (
        get_nonzero_vectors(queries)
        .orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, query_matrix = as_matrices(batch["embedding"], sample["embedding"])
            for query_id, query in zip(
                sample["vec_id"].to_numpy(), query_matrix.astype(np.float64)
            ):
                distances = np.linalg.norm(points - query, axis=1)
                top_k = np.sort(distances[batch["vec_id"].to_numpy() != query_id])[:k]
                yield pa.record_batch(
                    {"query_id": np.full(len(top_k), query_id), "exact": top_k}
                )

    exact_distances = graph.members.mapInArrow(
        search_brute_force, "query_id long, exact double"
    )
    ground_truth = keep_top_k(exact_distances, ["query_id"], ["exact"], k).groupBy(
        "query_id"
    )
    ground_truth = ground_truth.agg(
        F.max("exact").alias("reach"), F.count("*").alias("n_true")
    )
    is_hit = F.col("score") <= F.col("reach") * (1 + 1e-12)
    hits = ground_truth.join(neighbours, "query_id", "left").groupBy(
        "query_id", "n_true"
    )
    totals = hits.agg(F.count_if(is_hit).alias("n_hits")).agg(
        F.sum("n_hits"), F.sum("n_true")
    )
    n_hits, n_true = totals.first()
    return n_hits / n_true if n_true else 1.0


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))


def _group_by_task(rows: DataFrame, shards: range, blocks: range) -> GroupedData:
    with_task_id = rows.withColumn(
        "task", (F.col("shard") * len(blocks) + F.col("block")).cast("int")
    )
    return with_task_id.repartitionById(len(shards) * len(blocks), "task").groupBy(
        "task"
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, n_hits: int, beam_width: int
) -> pa.Table:
    """Find each query's approximate ``n_hits`` nearest nodes in one shard, with exact distances."""
    hits = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
    if shard.num_rows and block.num_rows:
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        first_ids = shard["first_id"].to_numpy()
        points, queries = _cast_to_safe_precision(
            *as_matrices(shard["embedding"], block["embedding"])
        )
        adjacency = _build_adjacency_lists(shard)
        # Node ids are hashes, so the first rows are a random sample. A query's own node is also
        # used as an entry point.
        entry_points = np.arange(min(max(_N_ENTRY_POINTS, n_hits), len(nodes)))
        query_rows = np.asarray(pc.index_in(block["node"], shard["node"]).fill_null(0))
        for query_id, query, query_row in zip(
            block["vec_id"].to_numpy(), queries, query_rows
        ):
            beam = _walk(
                points,
                adjacency,
                query,
                np.union1d(entry_points, query_row),
                beam_width,
            )
            diffs = points[beam] - query.astype(np.float64)
            # Sum from left to right so scores do not depend on the shard's zero-padding width.
            scores = np.sqrt(np.square(diffs).cumsum(axis=1)[:, -1])
            top_idx = np.lexsort((first_ids[beam], scores))[:n_hits]
            rows = beam[top_idx]
            hits.append(
                (
                    np.full(len(rows), query_id),
                    nodes[rows],
                    first_ids[rows],
                    scores[top_idx],
                )
            )
    return pa.table(
        [*map(np.concatenate, zip(*hits))], ["query_id", "node", "first_id", "score"]
    )


def _cast_to_safe_precision(*matrices: np.ndarray) -> list[np.ndarray]:
    """Keep float32 for speed if squaring cannot overflow or underflow; otherwise use float64."""

    def is_in_safe_range(matrix: np.ndarray) -> bool:
        magnitudes = np.abs(matrix)
        return (
            magnitudes.max() < 1e11
            and not ((magnitudes > 0) & (magnitudes < 1e-11)).any()
        )

    is_safe = all(
        matrix.dtype == np.float32 and is_in_safe_range(matrix) for matrix in matrices
    )
    return [
        np.asarray(matrix, np.float32 if is_safe else np.float64) for matrix in matrices
    ]


def _build_adjacency_lists(shard: pa.Table) -> np.ndarray:
    """Return each node's neighbour row indices, padded with row 0 (always already visited)."""
    links = shard["links"].combine_chunks()
    rows = pc.index_in(links.values, shard["node"])
    return as_matrices(pa.ListArray.from_arrays(links.offsets, rows))[0]


def _walk(
    points: np.ndarray,
    adjacency: np.ndarray,
    query: np.ndarray,
    frontier: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Score the frontier and expand the beam's nearest unexpanded nodes until none remain."""
    unvisited = np.ones(len(points), bool)
    positions = np.empty(len(points), np.int32)
    beam = frontier[:0]
    sq_distances = np.empty(0, points.dtype)
    is_open = np.empty(0, bool)
    while True:
        unvisited[frontier] = False
        diffs = points.take(frontier, axis=0)
        diffs -= query
        sq_distances = np.concatenate(
            [sq_distances, np.einsum("ij,ij->i", diffs, diffs)]
        )
        top_idx = np.argsort(sq_distances)[:beam_width]
        beam = np.concatenate([beam, frontier])[top_idx]
        sq_distances = sq_distances[top_idx]
        is_open = np.concatenate([is_open, np.ones(len(frontier), bool)])[top_idx]
        to_expand = is_open.nonzero()[0][: (beam_width + 1) // 2]
        if not len(to_expand):
            return beam
        is_open[to_expand] = False
        neighbours = adjacency.take(beam[to_expand], axis=0).ravel()
        neighbours = neighbours[unvisited.take(neighbours)]
        # Deduplicate neighbours: only one position is stored for each repeated node.
        positions[neighbours] = indices = np.arange(len(neighbours))
        frontier = neighbours[positions.take(neighbours) == indices]


def _rank_node_vectors(graph: NeighbourGraph, nodes: DataFrame, k: int) -> DataFrame:
    """Expand nodes to their member vectors and return the top ``k`` per query.

    Keeping ``k + 1`` nodes and members per node is enough, as at most one self-match is excluded.
    """
    member_ids = graph.members.select("node", "vec_id")
    top_members = (
        keep_top_k(member_ids, ["node"], ["vec_id"], k + 1).drop("rank").hint("merge")
    )
    candidates = join_salted(nodes, top_members, ["node"], "query_id").filter(
        "vec_id != query_id"
    )
    ranked = keep_top_k(candidates, ["query_id"], ["score", "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")
