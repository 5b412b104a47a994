"""Link 64-bit fingerprints within a Hamming distance, using a tree index in Gray code order.

Adjacent values in Gray order share most of their leading bits. Each tree node covers a range of
that order and stores the bits common to the whole range. If the common bits of two nodes already
exceed the distance threshold, that pair and all its descendant pairs are pruned. See Tang et
al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce"
(2015).

One tree is built for each of ``max_distance + 1`` bit rotations. Matching fingerprints share the
entire leading block in at least one rotation, so pairs that differ in that block are also pruned.

Tree levels above a page of fingerprints are DataFrames traversed with joins. Levels within a page
are traversed locally by the task that processes a page pair. Pages have a fixed size, so a large
cluster of similar fingerprints is distributed across as many tasks as needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lingomart.operators.numbering import number_rows
from lingomart.sources.scratch import materialize

PAGE_SIZE = 2048
# Children per node, above the page level and within a page respectively.
_UPPER_FAN_OUT = 16
_LOWER_FAN_OUT = 4
# Maximum number of node pairs a task expands per batch.
_PAIRS_PER_STEP = 16_384


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (``one``, ``other``) between distinct values of the ``fingerprint`` column.

    The edges form the same connected components as all pairs within Hamming distance
    ``max_distance``, but only a spanning forest is emitted for each page pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    n_fingerprints = max(fingerprints.count(), 1)
    pages = materialize(
        _build_pages(fingerprints, n_fingerprints, max_distance, page_size),
        "gray-pages",
    )
    pairs = find_candidate_page_pairs(
        pages, -(-n_fingerprints // page_size), max_distance
    )
    for side in ("a", "b"):
        ranks = pages.selectExpr("turn", f"node AS {side}", f"ranks AS {side}_ranks")
        pairs = pairs.join(ranks, ["turn", side])

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, a, b in zip(
                batch["turn"].to_pylist(), batch["a_ranks"], batch["b_ranks"]
            ):
                edges = _link_pages(
                    _to_gray_codes(a.values), _to_gray_codes(b.values), max_distance
                )
                unrotated = (edges >> rotation | edges << (64 - rotation) % 64).view(
                    np.int64
                )
                yield pa.record_batch(list(unrotated), ["one", "other"])

    return pairs.select("turn", "a_ranks", "b_ranks").mapInArrow(
        generate_edges, "one long, other long"
    )


def find_candidate_page_pairs(
    pages: DataFrame, n_pages: int, max_distance: int
) -> DataFrame:
    """Traverse the trees top-down to find page pairs (``a`` <= ``b``) that may contain a match."""
    levels = [pages.select("turn", "node", "all_set", "any_set")]
    parent = F.expr(f"node div {_UPPER_FAN_OUT}")
    while _UPPER_FAN_OUT ** (len(levels) - 1) < n_pages:
        grouped_by_parent = levels[-1].groupBy("turn", parent.alias("node"))
        levels.append(
            grouped_by_parent.agg(*_aggregate_shared_bits("all_set", "any_set"))
        )

    def get_children(level: DataFrame, side: str) -> DataFrame:
        mask = F.bitwise_not(F.col("all_set").bitwiseXOR(F.col("any_set")))
        child = F.struct("node", mask.alias("mask"), F.col("all_set").alias("bits"))
        return level.select("turn", parent.alias(side), child.alias(f"below_{side}"))

    pairs = levels.pop().selectExpr(
        "turn", "node AS a", "node AS b", "0L AS seen", "0 AS distance"
    )
    a, b = F.col("below_a"), F.col("below_b")
    common_mask = a["mask"].bitwiseAND(b["mask"])
    new_diff_bits = (
        a["bits"]
        .bitwiseXOR(b["bits"])
        .bitwiseAND(common_mask.bitwiseXOR(F.col("seen")))
    )
    distance = F.col("distance") + F.bit_count(new_diff_bits)
    prefix_matches = (
        F.shiftrightunsigned(new_diff_bits, 64 - _block_width(max_distance)) == 0
    )
    for level in reversed(levels):
        pairs = (
            pairs.join(get_children(level, "a"), ["turn", "a"])
            .join(get_children(level, "b"), ["turn", "b"])
            .filter(
                (a["node"] <= b["node"]) & prefix_matches & (distance <= max_distance)
            )
            .select("turn", a["node"], b["node"], common_mask, distance)
            .toDF(*pairs.columns)
        )
    return pairs.select("turn", "a", "b")


def _block_width(max_distance: int) -> int:
    return 64 // (max_distance + 1)


def _aggregate_shared_bits(all_set: str, any_set: str) -> tuple[Column, Column]:
    return F.bit_and(all_set).alias("all_set"), F.bit_or(any_set).alias("any_set")


def _build_pages(
    fingerprints: DataFrame, n_fingerprints: int, max_distance: int, page_size: int
) -> DataFrame:
    """Sort each rotation (``turn``) by Gray rank and split it into pages."""
    rotations = [
        block * _block_width(max_distance) for block in range(max_distance + 1)
    ]
    rotated = (
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
    )
    entries = fingerprints.select(
        "fingerprint", F.explode(F.lit(rotations)).alias("turn")
    )
    entries = entries.selectExpr("turn", f"{rotated} AS rank")
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    # Gray order is cyclic, so it does not matter that signed ranks start halfway through it.
    paged_entries = number_rows(entries, ["turn", "rank"]).selectExpr(
        "turn",
        f"(row_no - 1) % {n_fingerprints} div {page_size} AS node",
        "rank",
        "rank ^ shiftrightunsigned(rank, 1) AS code",
    )
    ranks = F.sort_array(F.collect_list("rank")).alias("ranks")
    return paged_entries.groupBy("turn", "node").agg(
        *_aggregate_shared_bits("code", "code"), ranks
    )


def _to_gray_codes(ranks: pa.Array) -> np.ndarray:
    unsigned = ranks.to_numpy().view(np.uint64)
    return unsigned ^ unsigned >> 1


def _link_pages(a: np.ndarray, b: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the edge endpoints of a spanning forest over the matches between two pages."""
    codes, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = np.arange(len(codes))
    for a_idx, b_idx in _find_close_code_pairs(a, b, max_distance):
        _union_sets(roots, inverse[a_idx], inverse[len(a) + b_idx])
    non_roots = np.flatnonzero(roots != np.arange(len(codes)))
    return codes[np.stack([non_roots, roots[non_roots]])]


def _find_close_code_pairs(
    a: np.ndarray, b: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two pages' trees in bounded batches and yield the indices of matching codes."""
    height = 1
    while _LOWER_FAN_OUT**height < max(len(a), len(b)):
        height += 1
    a_levels = _build_lower_levels(a, height)
    b_levels = _build_lower_levels(b, height)
    a_child, b_child = np.divmod(np.arange(_LOWER_FAN_OUT**2), _LOWER_FAN_OUT)
    trailing_bits = 64 - _block_width(max_distance)
    root = np.zeros(1, np.int64)
    stack = [(height - 1, root, root, np.zeros(1, np.uint64), np.zeros(1, np.uint8))]
    while stack:
        level, i, j, seen_mask, distance = stack.pop()
        (a_mask, a_bits), (b_mask, b_bits) = a_levels[level], b_levels[level]
        i, j = (
            i[:, None] * _LOWER_FAN_OUT + a_child,
            j[:, None] * _LOWER_FAN_OUT + b_child,
        )
        common_mask = a_mask[i] & b_mask[j]
        new_diff_bits = (a_bits[i] ^ b_bits[j]) & (common_mask ^ seen_mask[:, None])
        distance = distance[:, None] + np.bitwise_count(new_diff_bits)
        is_candidate = (distance <= max_distance) & (
            new_diff_bits >> trailing_bits == 0
        )
        is_candidate &= (i * _LOWER_FAN_OUT**level < len(a)) & (
            j * _LOWER_FAN_OUT**level < len(b)
        )
        candidates = [values[is_candidate] for values in (i, j, common_mask, distance)]
        if level == 0:
            yield candidates[0], candidates[1]
            continue
        for start in range(0, len(candidates[0]), _PAIRS_PER_STEP):
            batch_slice = slice(start, start + _PAIRS_PER_STEP)
            stack.append((level - 1, *(values[batch_slice] for values in candidates)))


def _build_lower_levels(
    codes: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compute each node's mask and shared bits, bottom-up from the individual codes."""
    all_set = any_set = np.pad(
        codes, (0, _LOWER_FAN_OUT**height - len(codes)), mode="edge"
    )
    levels = []
    for _ in range(height):
        levels.append((~(all_set ^ any_set), all_set))
        all_set = np.bitwise_and.reduce(all_set.reshape(-1, _LOWER_FAN_OUT), axis=1)
        any_set = np.bitwise_or.reduce(any_set.reshape(-1, _LOWER_FAN_OUT), axis=1)
    return levels


def _union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge union-find sets in place, pointing each ``roots`` entry to its set's minimum member."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
