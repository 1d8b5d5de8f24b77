"""Exact maximum inner product search between a query block and a data block, using dual cover tree traversal.

See Curtin and Ram, "Dual-tree Fast Exact Max-kernel Search" (2014). Vectors are integer-valued. Bounds are floats with
a margin for rounding error, and scores are exact.
"""

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 256
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Children cover their parent at its radius divided by this factor, unless that needs more than _MAX_CHILDREN of them.
_EXPANSION_BASE = 1.3
_MAX_CHILDREN = 16
_MARGIN = 1e-9


class _Node(NamedTuple):
    """A tree node whose ``members`` lie within ``radius`` of ``centre``, itself a member with L2 norm ``norm``."""

    centre: np.ndarray
    norm: float
    radius: float
    members: np.ndarray
    children: list


def build_greedy_net(
    points: np.ndarray, first_centre: np.ndarray, radius: float, max_centres: int
) -> tuple[list, np.ndarray, np.ndarray]:
    """Select up to ``max_centres`` centres more than ``radius`` apart by farthest-first traversal.

    Return the centres, the index of each point's nearest centre, and the distance to that centre.
    """
    centres = [first_centre]
    nearest = np.zeros(len(points), int)
    distances = np.linalg.norm(points - first_centre, axis=1)
    while len(centres) < max_centres and distances.max() > radius:
        centres.append(points[distances.argmax()])
        new_distances = np.linalg.norm(points - centres[-1], axis=1)
        nearest[new_distances < distances] = len(centres) - 1
        distances = np.minimum(distances, new_distances)
    return centres, nearest, distances


def inner_product_upper_bound(
    centre_product, query_norm, query_radius, data_norm, data_radius
):
    """Return an upper bound on inner products between two balls, given the inner product of their centres."""
    max_norm_product = (query_norm + query_radius) * (data_norm + data_radius)
    return np.maximum(
        centre_product
        + max_norm_product
        - query_norm * data_norm
        + _MARGIN * max_norm_product,
        LOWEST,
    )


class DualTreeSearch:
    """Finds the top ``k`` rows per query, excluding rows that score below its minimum or share its id."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        data_ids: np.ndarray,
        data: np.ndarray,
        k: int,
    ) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._data_ids = data_ids
        self._data = data
        self._k = k
        # Per-query thresholds for entering the top k: the minimum score, and the maximum id allowed on a tie.
        self._floors = min_scores.copy()
        self._floor_ids = np.full(len(min_scores), HIGHEST)
        self._best_by_leaf: dict[int, np.ndarray] = {}
        self.pairs_scored = 0

    def run(
        self, leaf_size: int = LEAF_SIZE
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query id, data id and score of each match."""
        self._visit(
            _build_cover_tree(self._queries, leaf_size),
            _build_cover_tree(self._data, leaf_size),
        )
        query_idx, data_ids, scores = np.hstack(
            [np.empty((3, 0), np.int64), *self._best_by_leaf.values()]
        )
        return self._query_ids[query_idx], data_ids, scores

    def _visit(self, query_node: _Node, data_node: _Node) -> None:
        if (
            _node_pair_upper_bound(query_node, data_node)
            < self._floors[query_node.members].min()
        ):
            return
        # Queries in a large-radius node share no best data child to visit first, so prefer splitting the query node.
        if query_node.children and (
            not data_node.children or 2 * query_node.radius >= data_node.radius
        ):
            for child in query_node.children:
                self._visit(child, data_node)
        elif data_node.children:
            for child in sorted(
                data_node.children,
                key=lambda child: -(query_node.centre @ child.centre),
            ):
                self._visit(query_node, child)
        else:
            self._compare(query_node, data_node)

    def _compare(self, query_node: _Node, data_node: _Node) -> None:
        queries = self._queries[query_node.members]
        data = self._data[data_node.members]
        ids = self._data_ids[data_node.members]
        if (query_node.norm + query_node.radius) * (
            data_node.norm + data_node.radius
        ) < 2**52:
            scores = (queries.astype(float) @ data.astype(float).T).astype(np.int64)
        else:
            scores = np.clip(
                queries.astype(object) @ data.astype(object).T, LOWEST, HIGHEST
            ).astype(np.int64)
        self.pairs_scored += scores.size

        min_scores = self._floors[query_node.members, None]
        max_tie_ids = self._floor_ids[query_node.members, None]
        is_candidate = (scores > min_scores) | (
            (scores == min_scores) & (ids <= max_tie_ids)
        )
        is_candidate &= ids != self._query_ids[query_node.members, None]
        if is_candidate.sum() > 4 * self._k * len(queries):
            # Cut off at the top k + 1 scores, because one of them may be a self-match.
            is_candidate &= (
                scores >= np.partition(scores, -self._k - 1, axis=1)[:, [-self._k - 1]]
            )
        query_idx, data_idx = np.nonzero(is_candidate)
        if len(query_idx):
            self._keep_best(
                query_node,
                np.stack(
                    [query_node.members[query_idx], ids[data_idx], scores[is_candidate]]
                ),
            )

    def _keep_best(self, leaf: _Node, matches: np.ndarray) -> None:
        matches = np.hstack(
            [self._best_by_leaf.get(leaf.members[0], matches[:, :0]), matches]
        )
        matches = matches[:, np.lexsort((matches[1], ~matches[2], matches[0]))]
        ranks = (
            np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0]) + 1
        )
        self._best_by_leaf[leaf.members[0]] = matches[:, ranks <= self._k]
        query_idx, ids, scores = matches[:, ranks == self._k]
        self._floors[query_idx], self._floor_ids[query_idx] = scores, ids


def _node_pair_upper_bound(query_node: _Node, data_node: _Node) -> float:
    return inner_product_upper_bound(
        query_node.centre @ data_node.centre,
        query_node.norm,
        query_node.radius,
        data_node.norm,
        data_node.radius,
    )


def _build_cover_tree(vectors: np.ndarray, leaf_size: int) -> _Node:
    points = vectors.astype(float)

    def build_node(members: np.ndarray, centre: np.ndarray) -> _Node:
        radius = np.linalg.norm(points[members] - centre, axis=1).max()
        node = _Node(centre, np.linalg.norm(centre), radius, members, [])
        if len(members) <= leaf_size:
            return node
        centres, nearest, distances = build_greedy_net(
            points[members], centre, radius / _EXPANSION_BASE, _MAX_CHILDREN
        )
        sizes = np.bincount(nearest, minlength=len(centres))
        # A subtree must have a smaller radius or fewer points than its parent, which bounds the depth. Inseparable
        # points, such as duplicates, and points from very small clusters are grouped into shared leaves.
        makes_progress = (distances.max() < radius / _EXPANSION_BASE) | (
            sizes < 0.9 * len(members)
        )
        is_subtree = makes_progress & (sizes > leaf_size // 8)
        node.children.extend(
            build_node(members[nearest == child], centres[child])
            for child in np.flatnonzero(is_subtree)
        )
        order = np.lexsort((distances, nearest))
        remaining = members[order[~is_subtree[nearest[order]]]]
        for start in range(0, len(remaining), leaf_size):
            node.children.append(
                build_node(
                    remaining[start : start + leaf_size], points[remaining[start]]
                )
            )
        return node

    return build_node(np.arange(len(points)), points[0])
