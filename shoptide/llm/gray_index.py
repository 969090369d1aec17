"""Hamming-distance similarity search over 64-bit fingerprints using a Gray-order index.

The index follows Tang et al., "Efficient processing of Hamming-distance-based similarity-search
queries over MapReduce" (2015). When sorted by Gray code rank, adjacent fingerprints share most of
their leading bits. Each node of a tree over that order stores two masks: the bits that are set
(``ones``) and unset (``zeros``) in all its descendants. A child's masks extend its parent's, so the
number of conflicting bits between two nodes can only grow with depth. Once it exceeds the maximum
distance, no fingerprints across the two subtrees can match and the node pair is pruned.

The upper levels are DataFrames traversed with joins. Their leaves are fixed-size blocks of
fingerprints, regardless of data skew; each candidate pair of blocks is searched within one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

from shoptide.llm.tasks import map_batches
from shoptide.operators.ordered import OrderedWindow
from shoptide.session import get_shuffle_partitions
from shoptide.sinks.tables import materialize

# Upper-level nodes have 2 ** 4 children; nodes within a block have two.
_FAN_OUT_BITS = 4
# Number of node pairs that a task expands per batch.
_STEP = 1 << 14
_ALL_BITS = np.uint64(2**64 - 1)


def gray_rank(fingerprint: Column) -> Column:
    """Return the rank of a 64-bit word in the reflected Gray code, minus 2 ** 63."""
    rank = fingerprint
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(shiftrightunsigned(rank, shift))
    return rank.bitwiseXOR(lit(-(2**63)))


def _build_tree_levels(
    members: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build each level's ``ones`` and ``zeros`` masks bottom-up. Padding leaves set all bits."""
    masks = np.full((2, 1 << height), _ALL_BITS)
    masks[:, : len(members)] = members, ~members
    levels = [tuple(masks)]
    for _ in range(height):
        masks = masks[:, ::2] & masks[:, 1::2]
        levels.append(tuple(masks))
    return levels


def find_hamming_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within ``max_distance`` across two blocks, once per pair in a self-join."""
    height = (max(len(left), len(right)) - 1).bit_length()
    left_levels = _build_tree_levels(left, height)
    right_levels = _build_tree_levels(right, height)
    is_self_join = np.array_equal(left, right)
    stack = [(height, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, a, b = stack.pop()
        (a_ones, a_zeros), (b_ones, b_zeros) = left_levels[level], right_levels[level]
        min_distance = np.bitwise_count(a_ones[a] & b_zeros[b] | a_zeros[a] & b_ones[b])
        is_candidate = min_distance <= max_distance
        candidates = np.flatnonzero(
            is_candidate & (a <= b) if is_self_join else is_candidate
        )
        a, b = a[candidates], b[candidates]
        if level == 0:
            yield a, b
            continue
        for start in range(0, len(a), _STEP):
            c = 2 * a[start : start + _STEP]
            d = 2 * b[start : start + _STEP]
            children = np.concatenate([c, c, c + 1, c + 1]), np.concatenate(
                [d, d + 1, d, d + 1]
            )
            stack.append((level - 1, *children))


def _find_component_roots(
    size: int, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return, for each of ``size`` nodes, the lowest node index in its connected component."""
    roots = np.arange(size)
    for a, b in edges:
        while ((a := roots[a]) != (b := roots[b])).any():
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots


def _build_blocks(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Group Gray-ordered fingerprints into blocks of ``block_size``, with 0-based IDs and masks."""
    ranked = fingerprints.withColumn("rank", gray_rank(col("fingerprint")))
    numbered = OrderedWindow.by(ranked, [], ["rank"]).with_number("position").rows
    sorted_members = sort_array(collect_list(struct("rank", "fingerprint")))
    return numbered.groupBy(
        expr(f"(position - 1) DIV {block_size}").alias("block")
    ).agg(
        bit_and("fingerprint").alias("ones"),
        bitwise_not(bit_or("fingerprint")).alias("zeros"),
        sorted_members["fingerprint"].alias("members"),
    )


def _find_candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return the block pairs ``a <= b`` that remain after pruning, with the masks of ``b``."""
    height = -(-max(blocks.count() - 1, 1).bit_length() // _FAN_OUT_BITS)
    pairs = blocks.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS a", "id AS b"
    )
    for level in reversed(range(height)):
        nodes = blocks.groupBy(shiftright("block", level * _FAN_OUT_BITS)).agg(
            bit_and("ones"), bit_and("zeros")
        )
        for side in "ab":
            first_child = shiftleft(side, _FAN_OUT_BITS)
            children = explode(
                sequence(first_child, first_child + (1 << _FAN_OUT_BITS) - 1)
            )
            masks = nodes.toDF(side, f"{side}_ones", f"{side}_zeros")
            pairs = pairs.withColumn(side, children).join(masks, side)
        min_distance = expr("bit_count(a_ones & b_zeros | a_zeros & b_ones)")
        candidates = pairs.filter("a <= b").filter(min_distance <= max_distance)
        pairs = candidates.select("a", "b").repartition(
            get_shuffle_partitions(blocks.sparkSession), "a"
        )
    return candidates.select("a", "b", "b_ones", "b_zeros")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return (``source``, ``target``) edges with the same connectivity as all matching pairs.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each task
    merges the pairs it finds into connected components and emits at most one edge per fingerprint,
    so a cluster of near duplicates produces no more rows than it has members.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for block_pair in zip(batch["left"], batch["right"], strict=True):
                left, right = (
                    block.values.to_numpy().view(np.uint64) for block in block_pair
                )
                offset = 0 if np.array_equal(left, right) else len(left)
                members = np.concatenate([left[:offset], right]).view(np.int64)
                matches = find_hamming_pairs(left, right, max_distance)
                roots = _find_component_roots(
                    len(members), ((a, b + offset) for a, b in matches)
                )
                non_roots = np.flatnonzero(roots != np.arange(len(members)))
                yield members[non_roots], members[roots[non_roots]]

    blocks = materialize(
        _build_blocks(fingerprints.select("fingerprint"), block_size), "blocks"
    )

    def join_members(pairs: DataFrame, key: str, name: str) -> DataFrame:
        # Repartition explicitly: the pairs are few and small, but each is expensive to process.
        repartitioned = pairs.repartition(
            get_shuffle_partitions(blocks.sparkSession), key
        )
        return repartitioned.join(
            blocks.select("block", "members").toDF(key, name).hint("merge"), key
        )

    # Only shuffle fingerprints that are within max_distance of the other block's masks.
    filter_expr = f"filter(left, own -> bit_count(own & b_zeros | ~own & b_ones) <= {max_distance})"
    left_members = join_members(
        _find_candidate_block_pairs(blocks, max_distance), "a", "left"
    )
    pairs = join_members(
        left_members.selectExpr("b", f"{filter_expr} AS left"), "b", "right"
    )
    return map_batches(
        pairs.select("left", "right"), find_edges, "source bigint, target bigint"
    )
