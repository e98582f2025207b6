"""A directed Vamana graph over the points of one shard, built with robust pruning (Subramanya et al., 2019).

Points are inserted in batches. A greedy search finds candidate neighbours for each point, and pruning
drops candidates that are much closer to an already selected neighbour, which keeps edge directions
diverse. All searches in a batch run in lockstep.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

_BATCH_SIZE = 256
_NUM_ENTRY_POINTS = 8
_PAIR_BATCH_SIZE = 1024


@dataclass(frozen=True)
class GraphParams:
    """Graph build parameters. Each node keeps up to `degree` neighbours out of `proposals` search candidates.

    A candidate is pruned only if a selected neighbour is `relaxation` times closer to it than the node is.
    """

    degree: int = 32
    proposals: int = 64
    relaxation: float = 1.2


@dataclass
class PrunedGraph:
    """A graph with adjacency lists (`edges`) padded with NO_NODE. The `entries` include the medoid and reach every node."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, params: GraphParams) -> PrunedGraph:
        """Build the graph. The result is deterministic for the same points in the same order."""
        order = np.random.default_rng(len(points)).permutation(len(points))
        medoid = np.square(points - points.mean(axis=0)).sum(axis=1).argmin()
        order = np.append(medoid, order[order != medoid])
        # Adjacency lists may exceed the maximum degree by 50% before they are pruned again.
        graph = cls(
            points,
            np.full((len(points), params.degree * 3 // 2), NO_NODE, np.int32),
            order[:1],
        )
        num_inserted = 1
        while num_inserted < len(points):
            batch = order[num_inserted : num_inserted + min(num_inserted, _BATCH_SIZE)]
            graph._prune(
                batch, graph.search(points[batch], params.proposals)[0], params
            )
            graph._link_back(batch, params)
            num_inserted += len(batch)
            graph.entries = order[: min(num_inserted, _NUM_ENTRY_POINTS)]
        overfull_nodes = np.flatnonzero(
            (graph.edges[:, params.degree :] != NO_NODE).any(axis=1)
        )
        graph._prune(overfull_nodes, graph.edges[overfull_nodes], params)
        graph.edges = graph.edges[:, : params.degree]
        graph.entries = np.append(graph.entries, graph._unreached())
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `beam_width` nearest nodes found by beam search for each query, and their squared distances."""
        results = [
            self._search(queries[i : i + _BATCH_SIZE], beam_width)
            for i in range(0, len(queries), _BATCH_SIZE)
        ]
        return np.concatenate([nodes for nodes, _ in results]), np.concatenate(
            [distances for _, distances in results]
        )

    def _search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        beam = np.full((len(queries), beam_width), NO_NODE, np.int32)
        distances = np.full((len(queries), beam_width), np.inf)
        # Node states: 0 = unseen, 1 = distance computed, 2 = expanded. NO_NODE indexes the last column.
        state = np.zeros((len(queries), len(self.points) + 1), np.int8)
        state[:, NO_NODE] = 2
        active = np.arange(len(queries))
        expansions_per_step = max(1, beam_width // 8)
        candidates = np.tile(self.entries.astype(np.int32), (len(queries), 1))
        while len(active):
            candidates.sort(axis=1)
            is_new = state[active[:, None], candidates] == 0
            is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            query_idx = np.repeat(active, is_new.sum(axis=1))
            nodes = candidates[is_new]
            state[query_idx, nodes] = 1
            candidate_distances = np.full(candidates.shape, np.inf)
            candidate_distances[is_new] = self._distances(queries, query_idx, nodes)

            merged = np.hstack([distances[active], candidate_distances])
            nearest = np.argsort(merged, axis=1)[:, :beam_width]
            distances[active] = np.take_along_axis(merged, nearest, 1)
            nodes = np.take_along_axis(
                np.hstack([beam[active], np.where(is_new, candidates, NO_NODE)]),
                nearest,
                1,
            )
            beam[active] = nodes

            is_expanded = state[active[:, None], nodes] == 2
            is_active = ~is_expanded.all(axis=1)
            frontier_idx = np.argsort(is_expanded[is_active], axis=1, kind="stable")[
                :, :expansions_per_step
            ]
            active = active[is_active]
            frontier = np.take_along_axis(nodes[is_active], frontier_idx, 1)
            state[active[:, None], frontier] = 2
            candidates = np.where(
                (frontier != NO_NODE)[..., None], self.edges[frontier], NO_NODE
            )
            candidates = candidates.reshape(
                len(active), expansions_per_step * self.edges.shape[1]
            )
        return beam, distances

    def _distances(
        self, queries: np.ndarray, query_idx: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        distances = np.empty(len(nodes))
        for start in range(0, len(nodes), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            differences = self.points.take(nodes[batch], axis=0)
            differences -= queries.take(query_idx[batch], axis=0)
            distances[batch] = np.einsum("ij,ij->i", differences, differences)
        return np.minimum(distances, np.finfo(float).max)

    def _prune(
        self, nodes: np.ndarray, candidate_lists: np.ndarray, params: GraphParams
    ) -> None:
        """Set each node's edges by robust pruning of its row of candidates, which must be distinct."""
        for start in range(0, len(nodes), _BATCH_SIZE):
            batch = nodes[start : start + _BATCH_SIZE]
            candidates = candidate_lists[start : start + _BATCH_SIZE]
            differences = self.points[candidates] - self.points[batch, None]
            distances = np.where(
                candidates == NO_NODE,
                np.inf,
                np.einsum("nod,nod->no", differences, differences),
            )
            order = np.arange(len(batch))[:, None], np.argsort(distances, axis=1)
            candidates = candidates[order]
            differences = differences[order]
            distances = distances[order]
            dot_products = differences @ differences.transpose(0, 2, 1)

            is_selected = np.zeros(candidates.shape, bool)
            remaining_degree = np.full(len(batch), params.degree)
            distance_to_selected = np.full(candidates.shape, np.inf)
            # Run the strict pass first, or nodes in a dense cluster would use all their edges within the cluster.
            for factor in (1.0, params.relaxation**2):
                for col in range(candidates.shape[1]):
                    rows = np.flatnonzero(
                        (factor * distance_to_selected[:, col] > distances[:, col])
                        & (remaining_degree > 0)
                    )
                    pair_distances = (
                        distances[rows]
                        + distances[rows, col, None]
                        - 2 * dot_products[rows, col]
                    )
                    distance_to_selected[rows] = np.minimum(
                        distance_to_selected[rows], pair_distances
                    )
                    is_selected[rows, col], distance_to_selected[rows, col] = True, 0
                    remaining_degree[rows] -= 1
            self._set_edges(batch, np.where(is_selected, candidates, NO_NODE))

    def _link_back(self, batch: np.ndarray, params: GraphParams) -> None:
        """Add reverse edges to the newly inserted nodes, pruning any adjacency lists that overflow."""
        is_edge = self.edges[batch] != NO_NODE
        sources = np.repeat(batch, is_edge.sum(axis=1))
        targets = self.edges[batch][is_edge]
        nodes, counts = np.unique(targets, return_counts=True)
        reverse_edges = np.full((len(nodes), counts.max(initial=0)), NO_NODE, np.int32)
        reverse_edges[np.arange(reverse_edges.shape[1]) < counts[:, None]] = sources[
            np.argsort(targets, kind="stable")
        ]
        candidates = compact_rows(np.hstack([self.edges[nodes], reverse_edges]))
        is_overfull = (candidates[:, self.edges.shape[1] :] != NO_NODE).any(axis=1)
        self._set_edges(nodes[~is_overfull], candidates[~is_overfull])
        self._prune(nodes[is_overfull], candidates[is_overfull], params)

    def _set_edges(self, nodes: np.ndarray, targets: np.ndarray) -> None:
        targets = compact_rows(targets)
        self.edges[nodes] = NO_NODE
        self.edges[nodes, : targets.shape[1]] = targets

    def _unreached(self) -> np.ndarray:
        visited = np.append(np.zeros(len(self.points), bool), True)
        frontier = self.entries
        while len(frontier):
            visited[frontier] = True
            frontier = self.edges[frontier].ravel()
            frontier = np.unique(frontier[~visited[frontier]])
        return np.flatnonzero(~visited)


def compact_rows(nodes: np.ndarray) -> np.ndarray:
    """Move NO_NODE padding to the end of each row and trim the array to the longest unpadded row."""
    return np.sort(nodes, axis=1)[:, ::-1][
        :, : (nodes != NO_NODE).sum(axis=1).max(initial=1)
    ]
