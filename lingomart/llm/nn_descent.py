"""Build an approximate nearest-neighbour graph over all vectors using NN-descent.

A neighbour of a neighbour is likely to be a neighbour too (Dong et al., "Efficient K-Nearest
Neighbor Graph Construction for Generic Similarity Measures", 2011). Each iteration runs a local
join at every node (the pivot) to compare its forward and reverse neighbours. Joining across tasks
would shuffle dozens of copies of every vector per iteration. Instead, Spark partitions the
distinct vectors into shards of bounded size and edges stay within a shard, so vectors are not
replicated and iterations run entirely in memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lingomart.llm.vectors import as_matrices, get_valid_vectors
from lingomart.session import SHUFFLE_CLEANUP_SETTINGS, lent_settings
from lingomart.sources.scratch import materialize

# Together these approximate limits bound the shard size for any vector dimension.
NODES_PER_SHARD = 50_000
_COMPONENTS_PER_SHARD = 2**24
# Don't split shards below this size just to use idle cores, as every query searches every shard.
_MIN_SHARD_SIZE = 8192
# Shuffle files hold only about 1 / _WAVES of the nodes at a time.
_WAVES = 4

# Candidate edges are deduplicated after each group of pivots.
_SEATS_PER_GROUP = 2**18
_PIVOTS_PER_STEP = 32
_LISTS_PER_MERGE = 255
# Number of neighbours proposed for each candidate from the other candidates of the same pivot.
_N_PROPOSALS = 2
# Edges kept from the random initialization. They connect otherwise isolated clusters.
_N_LONG_RANGE_LINKS = 4


@dataclass(frozen=True)
class NeighbourGraph:
    """A sharded k-NN graph. Equal vectors share a node so duplicates cannot fill a neighbour list."""

    # ``shard``, ``node``, ``first_id`` (the node's lowest ``vec_id``), ``embedding`` and ``links``.
    nodes: DataFrame
    # ``vec_id``, ``embedding`` and ``node`` of every indexed row.
    members: DataFrame
    n_nodes: int
    n_shards: int
    # Maximum number of vectors of this dimension per task.
    capacity: int


class _NeighbourLists(NamedTuple):
    """One row of neighbours per node, sorted nearest first and padded with -1."""

    others: np.ndarray
    squares: np.ndarray
    is_new: np.ndarray


def get_nonzero_vectors(rows: DataFrame) -> DataFrame:
    """Return the valid nonzero vectors, each with a ``node`` id hashed from its embedding."""
    nonzero = get_valid_vectors(rows.filter(F.exists("embedding", lambda x: x != 0)))
    return nonzero.withColumn(
        "node", F.xxhash64(F.col("embedding").cast("array<double>"))
    )


def build_graph(
    vectors: DataFrame, degree: int = 24, min_change: float = 0.2
) -> NeighbourGraph:
    """Link each distinct vector to up to ``degree`` forward and ``degree`` reverse neighbours.

    Edges stay within a shard. Iteration stops once the fraction of a shard's edges that are new
    no longer exceeds ``min_change``.
    """

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        src, dst = _run_nn_descent(*as_matrices(shard["embedding"]), degree, min_change)
        offsets = np.searchsorted(src, np.arange(shard.num_rows + 1))
        links = pa.ListArray.from_arrays(offsets, shard["node"].to_numpy()[dst])
        return shard.append_column("links", links)

    spark = vectors.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    with lent_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        members = materialize(get_nonzero_vectors(vectors), "members")
        n_nodes, dimension = members.agg(
            F.count_distinct("node"), F.max(F.size("embedding"))
        ).first()
        capacity = min(NODES_PER_SHARD, _COMPONENTS_PER_SHARD // (dimension or 1) + 1)
        n_shards = max(
            n_nodes // capacity + 1, min(parallelism, n_nodes // _MIN_SHARD_SIZE)
        )

        sharded = members.withColumn(
            "shard", F.pmod("node", F.lit(n_shards)).cast("int")
        )
        nodes = sharded.groupBy("shard", "node").agg(
            F.min("vec_id").alias("first_id"), F.min("embedding").alias("embedding")
        )
        schema = f"{nodes.schema.toDDL()}, links array<long>"
        subgraphs = []
        for wave in plan_shard_waves(n_shards, parallelism):
            wave_nodes = nodes.filter(F.col("shard").between(wave[0], wave[-1]))
            shard_groups = wave_nodes.repartitionById(len(wave), "shard").groupBy(
                "shard"
            )
            subgraphs.append(
                materialize(
                    shard_groups.applyInArrow(build_shard_graph, schema), "graph"
                )
            )
    return NeighbourGraph(
        reduce(DataFrame.union, subgraphs), members, n_nodes, n_shards, capacity
    )


def plan_shard_waves(
    n_shards: int, parallelism: int, tasks_per_shard: int = 1
) -> list[range]:
    """Split shards into ranges to shuffle sequentially, at most one per required wave of tasks."""
    n_task_waves = math.ceil(n_shards * tasks_per_shard / parallelism)
    n_waves = min(_WAVES * tasks_per_shard, n_task_waves, n_shards)
    return [
        range(i * n_shards // n_waves, (i + 1) * n_shards // n_waves)
        for i in range(n_waves)
    ]


def _run_nn_descent(
    points: np.ndarray, degree: int, min_change: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct edges as source and destination indices into ``points``, sorted by source."""
    n, rng = len(points), np.random.default_rng(0)
    candidates = _assign_random_pivots(n, degree, rng)
    neighbours = initial = _run_local_join(
        points, _init_neighbour_lists(n, degree), candidates, candidates >= 0, degree
    )
    while neighbours.is_new.sum() > min_change * degree * n:
        # A hub can be every node's neighbour, so sample reverse neighbours down to a fixed limit.
        reverse = _get_reverse_neighbours(
            neighbours, rng.random(neighbours.others.shape) - neighbours.is_new
        )
        neighbours = _run_local_join(
            points,
            neighbours,
            *_build_pivot_candidates(neighbours, reverse),
            _N_PROPOSALS,
        )

    reverse = _get_reverse_neighbours(neighbours, neighbours.squares)
    links = np.sort(
        np.hstack(
            [neighbours.others, reverse.others, initial.others[:, :_N_LONG_RANGE_LINKS]]
        )
    )
    is_distinct = np.diff(links, prepend=-1) > 0
    return is_distinct.nonzero()[0], links[is_distinct]


def _init_neighbour_lists(n: int, degree: int) -> _NeighbourLists:
    return _NeighbourLists(
        *(
            np.full((n, degree), fill_value)
            for fill_value in (np.int32(-1), np.inf, False)
        )
    )


def _assign_random_pivots(n: int, degree: int, rng: np.random.Generator) -> np.ndarray:
    """Assign every node to two random pivots, each of which gets about 2 * degree nodes."""
    n_pivots = n // (2 * degree) + 1
    padding = np.full(n_pivots * 2 * degree - n, -1)
    permutations = (np.append(rng.permutation(n), padding) for _ in range(2))
    return np.vstack(
        [permutation.reshape(-1, n_pivots).T for permutation in permutations]
    )


def _build_pivot_candidates(
    forward: _NeighbourLists, reverse: _NeighbourLists
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pivot's distinct candidate indices, padded with -1, and a mask of the new ones."""
    packed = np.hstack(
        [neighbours.others * 2 + neighbours.is_new for neighbours in (forward, reverse)]
    )
    candidates, is_new = np.divmod(-np.sort(-packed), 2)
    candidates[:, 1:][np.diff(candidates) == 0] = -1
    return candidates, is_new == 1


def _get_reverse_neighbours(
    neighbours: _NeighbourLists, sort_keys: np.ndarray
) -> _NeighbourLists:
    """Return each node's reverse neighbours, keeping the lowest ``sort_keys`` if there are too many."""
    is_valid = neighbours.others >= 0
    edges = (
        is_valid.nonzero()[0],
        neighbours.squares[is_valid],
        neighbours.is_new[is_valid],
    )
    return _select_top_edges(
        neighbours.others[is_valid], sort_keys[is_valid], edges, *is_valid.shape
    )


def _select_top_edges(
    src: np.ndarray,
    sort_keys: np.ndarray,
    edges: tuple[np.ndarray, ...],
    n: int,
    degree: int,
) -> _NeighbourLists:
    """Select up to ``degree`` edges per source node, those with the lowest ``sort_keys``."""
    order = np.argsort(sort_keys)
    # Downcast because NumPy uses radix sort for small integer types.
    order = order[np.argsort(src.astype(np.min_scalar_type(n))[order], kind="stable")]
    counts = np.bincount(src, minlength=n)
    is_filled = np.arange(degree) < counts[:, None]
    selected = order[
        ((counts.cumsum() - counts)[:, None] + np.arange(degree))[is_filled]
    ]
    neighbours = _init_neighbour_lists(n, degree)
    for column, values in zip(neighbours, edges):
        column[is_filled] = values[selected]
    return neighbours


def _run_local_join(
    points: np.ndarray,
    neighbours: _NeighbourLists,
    candidates: np.ndarray,
    is_new: np.ndarray,
    n_proposals: int,
) -> _NeighbourLists:
    """Refine ``neighbours`` with each pivot's nearest candidate pairs in which either node is new."""
    n, degree = neighbours.others.shape
    is_valid = neighbours.others >= 0
    max_sq_dists = neighbours.squares[:, -1].copy()
    runs = [
        (
            is_valid.nonzero()[0] * n + neighbours.others[is_valid],
            neighbours.squares[is_valid],
        )
    ]
    for group in np.array_split(
        np.arange(len(candidates)), candidates.size // _SEATS_PER_GROUP + 1
    ):
        proposals = []
        for start in range(0, len(group), _PIVOTS_PER_STEP):
            batch = group[start : start + _PIVOTS_PER_STEP]
            for src, dst, sq_dist in _iter_nearest_candidates(
                points, candidates[batch], is_new[batch], n_proposals
            ):
                is_closer = sq_dist < max_sq_dists[src]
                proposals.append(
                    (src[is_closer] * np.int64(n) + dst[is_closer], sq_dist[is_closer])
                )
        edge_keys, sq_dists = map(np.concatenate, zip(*proposals))
        edge_keys, unique_indices = np.unique(edge_keys, return_index=True)
        runs.append((edge_keys, sq_dists[unique_indices]))
    node_ranges = (
        range(n)[start : start + _LISTS_PER_MERGE]
        for start in range(0, n, _LISTS_PER_MERGE)
    )
    return _NeighbourLists(
        *map(
            np.vstack,
            zip(*(_merge(runs, node_range, n, degree) for node_range in node_ranges)),
        )
    )


def _merge(
    runs: list[tuple[np.ndarray, np.ndarray]], node_range: range, n: int, degree: int
) -> _NeighbourLists:
    """Merge sorted ``runs`` into the neighbour lists for ``node_range``.

    A run holds ascending edge keys, encoded as ``src * n + dst``, and their squared distances.
    Edges missing from the first run are marked as new.
    """
    chunks = []
    for edge_keys, sq_dists in runs:
        edge_slice = slice(
            *edge_keys.searchsorted([node_range.start * n, node_range.stop * n])
        )
        chunks.append((edge_keys[edge_slice], sq_dists[edge_slice]))
    edge_keys, sq_dists = map(np.concatenate, zip(*chunks))
    edge_keys, unique_indices = np.unique(edge_keys, return_index=True)
    src, dst = np.divmod(edge_keys, n)
    sq_dists = sq_dists[unique_indices]
    is_new = unique_indices >= len(chunks[0][0])
    return _select_top_edges(
        src - node_range.start,
        sq_dists,
        (dst, sq_dists, is_new),
        len(node_range),
        degree,
    )


def _iter_nearest_candidates(
    points: np.ndarray, candidates: np.ndarray, is_new: np.ndarray, n_proposals: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per rank, the nodes, their next nearest at the same pivot, and squared distances."""
    n_slots = candidates.shape[1]
    src = candidates.ravel()
    flat_indices = np.arange(candidates.size)
    pivots, slots = np.divmod(flat_indices, n_slots)
    offsets = points.take(candidates, axis=0).astype(np.float64)
    offsets -= offsets[:, :1].copy()
    dot_products = offsets @ offsets.transpose(0, 2, 1)
    half_sq_norms = np.where(
        candidates < 0, np.inf, dot_products.diagonal(axis1=1, axis2=2) / 2
    )
    # Rank by half the squared distance minus the source's term. Skip old-old pairs: already compared.
    scores = np.stack([np.where(is_new, half_sq_norms, np.inf), half_sq_norms])[
        is_new.ravel().astype(int), pivots
    ]
    scores -= dot_products.reshape(-1, n_slots)
    scores[flat_indices, slots] = np.inf
    for _ in range(n_proposals):
        nearest = scores.argmin(axis=1)
        sq_dists = 2 * (scores[flat_indices, nearest] + half_sq_norms.ravel())
        scores[flat_indices, nearest] = np.inf
        is_valid = np.isfinite(sq_dists)
        yield src[is_valid], candidates[pivots, nearest][is_valid], sq_dists[is_valid]
