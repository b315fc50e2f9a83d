"""Cover trees (Beygelzimer, Kakade and Langford, 2006) and dual-tree inner-product search (Curtin and Ram, 2014)."""

from collections.abc import Iterator

import numpy as np

# The ratio between the covering radii of consecutive levels. Distances concentrate in high dimensions, so a
# ratio of 2 would make nearly every point a child of the root.
LEVEL_RATIO = 1.1

# Nodes with at most this many points are not split: one matrix product is cheaper than another tree level.
LEAF_SIZE = 96

_PROBES_PER_RESULT = 4
_SCORE_BATCH_SIZE = 1 << 20


class CoverTree:
    """A cover tree over integer vectors. Each node is a ball centred on one of its points, shared with its first child.

    A node's children cover it with a radius ``LEVEL_RATIO`` times smaller, and their centres are separated by more
    than that radius. Node 0 is the root. Points are sorted by id.
    """

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_points: int = LEAF_SIZE
    ):
        id_order = np.argsort(ids, kind="stable")
        self.ids = ids[id_order]
        self.points = points[id_order].astype(
            np.min_scalar_type(-1 - int(np.abs(points).max(initial=0)))
        )
        self.order = np.arange(len(ids))

        float_points = self.points.astype(np.float64)
        nodes = [(0, 0, len(ids))]
        radii = []
        children = []
        for centre, start, size in nodes:
            members = self.order[start : start + size]
            distances = _distances(float_points[members], float_points[centre])
            radii.append(distances.max())
            first_child = len(nodes)
            if size > leaf_points and radii[-1] > 0:
                new_centres, assignments = _build_greedy_net(
                    float_points[members], distances, radii[-1] / LEVEL_RATIO
                )
                sizes = np.bincount(assignments)
                nodes.extend(
                    zip(
                        [centre, *members[new_centres]],
                        start + np.cumsum(sizes) - sizes,
                        sizes,
                    )
                )
                members[:] = members[np.argsort(assignments, kind="stable")]
            children.append((first_child, len(nodes) - first_child))
        self.centre, self.start, self.size = np.array(nodes).T
        self.first_child, self.child_count = np.array(children).T
        self.radius = np.array(radii)

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points under the given nodes."""
        return self.order[_concat_ranges(self.start[nodes], self.size[nodes])]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the child node indices of the given nodes."""
        return _concat_ranges(self.first_child[nodes], self.child_count[nodes])


class DualTreeSearch:
    """Top-``k`` inner-product search that excludes points with the query's id and breaks ties by smallest id."""

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self.queries, self.data, self.k = queries, data, k
        dimensions = min(queries.points.shape[1], data.points.shape[1])
        self.asked, self.stored = (
            tree.points[:, :dimensions].astype(np.float64) for tree in (queries, data)
        )
        self.asked_norms, self.stored_norms = (
            np.linalg.norm(vectors, axis=1) for vectors in (self.asked, self.stored)
        )
        self.largest_score = self.asked_norms.max() * self.stored_norms.max()
        if self.largest_score >= 2.0**62:
            raise OverflowError("the vectors are too long for 64-bit scores")
        self.kth_scores = np.full(len(queries.ids), -np.inf)
        self.scored_pairs = 0

    def results(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of query ids, point ids and scores. Child query nodes inherit only the unpruned data nodes."""
        stack = [(0, np.array([0]))]
        while stack:
            query_node, cover_set = stack.pop()
            query_idx = self.queries.members(np.array([query_node]))
            cover_set = self._descend(query_node, query_idx, cover_set)
            if self.queries.child_count[query_node]:
                stack.extend(
                    (child, cover_set)
                    for child in self.queries.children(np.array([query_node]))
                )
            elif len(cover_set):
                candidates = np.sort(self.data.members(cover_set))
                batch_size = max(1, _SCORE_BATCH_SIZE // len(candidates))
                yield from (
                    self._best(query_idx[i : i + batch_size], candidates)
                    for i in range(0, len(query_idx), batch_size)
                )

    def _descend(
        self, query_node: int, query_idx: np.ndarray, cover_set: np.ndarray
    ) -> np.ndarray:
        """Prune and expand ``cover_set`` until each node is a leaf or is smaller than a non-leaf ``query_node``."""
        centre = self.queries.centre[query_node]
        radius = self.queries.radius[query_node]
        min_radius = radius if self.queries.child_count[query_node] else 0
        while True:
            centres = self.data.centre[cover_set]
            radii = self.data.radius[cover_set]
            scores = self.stored[centres] @ self.asked[centre]
            self._probe(
                query_idx, centres[np.argsort(-scores)[: _PROBES_PER_RESULT * self.k]]
            )
            bounds = (
                scores
                + radius * self.stored_norms[centres]
                + radii * self.asked_norms[centre]
                + radius * radii
            )
            cover_set = cover_set[
                bounds + 1e-9 * self.largest_score >= self.kth_scores[query_idx].min()
            ]
            should_expand = (self.data.child_count[cover_set] > 0) & (
                self.data.radius[cover_set] >= min_radius
            )
            if not should_expand.any():
                return cover_set
            cover_set = np.concatenate(
                [
                    cover_set[~should_expand],
                    self.data.children(cover_set[should_expand]),
                ]
            )

    def _probe(self, query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        """Tighten the lower bound on each query's kth-best score by scoring a few likely candidates."""
        if len(point_idx) >= self.k:
            scores = self.asked[query_idx] @ self.stored[point_idx].T
            scores[self.queries.ids[query_idx, None] == self.data.ids[point_idx]] = (
                -np.inf
            )
            self.kth_scores[query_idx] = np.maximum(
                self.kth_scores[query_idx], np.partition(scores, -self.k)[:, -self.k]
            )

    def _best(
        self, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        exact_dtype = np.float64 if self.largest_score < 2.0**52 else np.int64
        dimensions = self.asked.shape[1]
        query_vecs = self.queries.points[query_idx, :dimensions]
        data_vecs = self.data.points[point_idx, :dimensions]
        scores = (
            query_vecs.astype(exact_dtype) @ data_vecs.astype(exact_dtype).T
        ).astype(np.int64)
        self.scored_pairs += scores.size
        is_self_match = self.queries.ids[query_idx, None] == self.data.ids[point_idx]
        scores[is_self_match] = np.iinfo(np.int64).min

        k = min(self.k, len(point_idx))
        kth_scores = np.partition(scores, -k)[:, [-k]]
        is_above = scores > kth_scores
        is_tied = scores == kth_scores
        selected_ties = is_tied & (
            is_tied.cumsum(axis=1, dtype=np.int32)
            <= k - is_above.sum(axis=1, keepdims=True)
        )
        rows, columns = np.nonzero((is_above | selected_ties) & ~is_self_match)
        return (
            self.queries.ids[query_idx[rows]],
            self.data.ids[point_idx[columns]],
            scores[rows, columns],
        )


def _build_greedy_net(
    points: np.ndarray, distances: np.ndarray, radius: float
) -> tuple[list[int], np.ndarray]:
    """Add centres by farthest-first traversal until every point is within ``radius`` of one.

    Returns the new centres and each point's nearest-centre assignment.
    """
    centres = []
    assignments = np.zeros(len(points), np.int64)
    while distances[farthest := distances.argmax()] > radius:
        centres.append(farthest)
        new_distances = _distances(points, points[farthest])
        assignments[new_distances < distances] = len(centres)
        distances = np.minimum(distances, new_distances)
    return centres, assignments


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    offsets = points - centre
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )
