"""A hierarchical index for Hamming distance search over 64-bit fingerprints.

Fingerprints that are adjacent in Gray code order share most of their bits. At each level, the bits
common to a group of nodes are moved into their parent, so a search counts each differing bit once
per subtree and prunes the subtree as soon as the distance exceeds the radius (Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from feedmill.llm.runs import lengths_to_bounds, concat_ranges

FANOUT = 4

# Maximum number of (query, node) pairs a search expands at once.
FRONTIER = 2**16


class TreeLevel(NamedTuple):
    """Per-node arrays for one level: bit mask, masked bit values, child range and last leaf."""

    masks: np.ndarray
    patterns: np.ndarray
    first_child: np.ndarray
    children: np.ndarray
    last_leaf: np.ndarray


class GrayIndex:
    """An index with one tree per page of fingerprints.

    Pages must be stored contiguously, each sorted in Gray code order.
    """

    def __init__(self, fingerprints: np.ndarray, page_sizes: np.ndarray):
        leaves = np.arange(len(fingerprints))
        leaf_masks = np.full(len(leaves), ~np.uint64(0))
        level = TreeLevel(
            leaf_masks, fingerprints, leaves, np.zeros_like(leaves), leaves
        )
        self._levels = [level]
        while len(level.masks) > len(page_sizes):
            parent_counts = -(-page_sizes // FANOUT)
            first_child = np.repeat(
                lengths_to_bounds(page_sizes)[:-1], parent_counts
            ) + FANOUT * concat_ranges(0, parent_counts)
            child_counts = np.diff(first_child, append=len(level.masks))
            common_ones = np.bitwise_and.reduceat(
                level.patterns & level.masks, first_child
            )
            common_zeros = np.bitwise_and.reduceat(
                ~level.patterns & level.masks, first_child
            )
            level.masks[:] &= ~np.repeat(common_ones | common_zeros, child_counts)
            last_leaf = level.last_leaf[first_child + child_counts - 1]
            level = TreeLevel(
                common_ones | common_zeros,
                common_ones,
                first_child,
                child_counts,
                last_leaf,
            )
            self._levels.append(level)
            page_sizes = parent_counts

    def search(
        self, queries: np.ndarray, pages: np.ndarray, after: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and leaf indices of matches within ``radius``, in bounded batches.

        Each query searches only its page's tree, and only leaves with an index above its ``after``.
        """
        initial_distances = np.zeros(len(queries), np.uint8)
        stack = [
            (len(self._levels) - 1, np.arange(len(queries)), pages, initial_distances)
        ]
        while stack:
            height, *frontier = stack.pop()
            if len(frontier[0]) > FRONTIER:
                stack.append((height, *(values[FRONTIER:] for values in frontier)))
            query_ids, node_ids, distances = (values[:FRONTIER] for values in frontier)
            level = self._levels[height]
            differing_bits = (
                queries[query_ids] ^ level.patterns[node_ids]
            ) & level.masks[node_ids]
            distances = distances + np.bitwise_count(differing_bits)
            candidates = np.flatnonzero(
                (distances <= radius) & (level.last_leaf[node_ids] > after[query_ids])
            )
            query_ids = query_ids[candidates]
            node_ids = node_ids[candidates]
            distances = distances[candidates]
            if height == 0:
                yield query_ids, node_ids
            else:
                child_counts = level.children[node_ids]
                child_ids = concat_ranges(level.first_child[node_ids], child_counts)
                query_ids = query_ids.repeat(child_counts)
                distances = distances.repeat(child_counts)
                stack.append((height - 1, query_ids, child_ids, distances))


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``(left, right)`` pair and return the updated ``roots``.

    ``roots`` maps each element to the smallest member of its connected component.
    """
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
