"""Vamana proximity graph for one shard of vectors (Subramanya et al., 2019).

Points are inserted in batches of increasing size. A greedy search finds candidate neighbours for
each point, robust pruning drops those dominated by a nearer neighbour, and reverse edges are added.
Searches are vectorized across each batch, with one NumPy step per hop.

A graph is a matrix with one row of neighbour indices per point. Empty slots hold a sentinel equal
to the number of points.
"""

import numpy as np

from carespine.llm.arrays import concat_ranges, run_bounds

ENTRY_POINTS = 32

_BATCH_SIZE = 256
_EXPANDED = 1
_MIN_NORM = 1e-9


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, slack: float
) -> np.ndarray:
    """Build a graph for maximum inner product search from distinct, randomly ordered vectors.

    The last column links each point to the next, so that every point is reachable.
    """
    points = _as_points(_invert_norms(vectors))
    num_points = len(vectors)
    half_sq_norms = np.einsum("ij,ij->i", points, points) / 2
    graph = np.full((num_points + 1, degree + degree // 2), num_points, np.int32)
    inserted = 1
    while inserted < num_points:
        batch = np.arange(
            inserted, min(inserted + min(inserted // 4 + 1, _BATCH_SIZE), num_points)
        )
        entry_points = np.arange(min(inserted, ENTRY_POINTS))
        _, visited = _greedy_search(
            points, half_sq_norms, graph, points[batch], entry_points, beam_width
        )
        graph[batch, :degree] = robust_prune(points, batch, visited, degree, slack)
        _add_reverse_edges(points, graph, batch, degree, slack)
        inserted += len(batch)
    all_nodes = np.arange(num_points)
    pruned = robust_prune(points, all_nodes, graph[:num_points], degree, slack)
    return np.column_stack([pruned, (all_nodes + 1) % num_points]).astype(np.int32)


def beam_search(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the approximate top `beam_width` points by inner product for each query."""
    num_points = len(vectors)
    points = _as_points(vectors)
    graph = _deduplicate_within_rows(
        np.vstack([graph, np.full_like(graph[:1], num_points)]), num_points
    )
    top_by_norm = np.argsort(
        -np.linalg.norm(points[:num_points], axis=1), kind="stable"
    )[:ENTRY_POINTS]
    entry_points = np.union1d(np.arange(min(num_points, ENTRY_POINTS)), top_by_norm)
    scale = np.abs(queries).max(axis=1, keepdims=True)
    queries = (queries / np.where(scale > 0, scale, 1)).astype(np.float32)
    bias = np.zeros(num_points + 1, np.float32)
    width = min(beam_width, num_points)
    batches = (
        queries[start : start + _BATCH_SIZE]
        for start in range(0, len(queries), _BATCH_SIZE)
    )
    return np.vstack(
        [
            _greedy_search(points, bias, graph, batch, entry_points, width)[0]
            for batch in batches
        ]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    slack: float,
) -> np.ndarray:
    """Select up to `degree` neighbours from each node's candidates, nearest first.

    A candidate is pruned if a selected neighbour is `slack` times closer to it than the node is.
    Remaining slots are backfilled with pruned candidates, so that a tight cluster is not reachable
    only through its centre.
    """
    sentinel = len(points) - 1
    selected = np.full((len(nodes), degree), sentinel, np.int32)
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        ids = _deduplicate_within_rows(candidates[batch], sentinel)
        offsets = points[ids] - points[nodes[batch], None]
        gram = offsets @ offsets.transpose(0, 2, 1)
        sq_dists = np.einsum("ijj->ij", gram)
        eligible = np.where(
            (ids != sentinel) & (ids != nodes[batch, None]), sq_dists, np.inf
        )
        rows = np.arange(len(ids))
        unselected = eligible.copy()
        for slot in range(degree):
            best = eligible.argmin(axis=1)
            best = np.where(
                eligible[rows, best] < np.inf, best, unselected.argmin(axis=1)
            )
            selected[batch, slot] = np.where(
                unselected[rows, best] < np.inf, ids[rows, best], sentinel
            )
            unselected[rows, best] = np.inf
            sq_dists_to_best = (
                sq_dists + sq_dists[rows, best, None] - 2 * gram[rows, best]
            )
            eligible[slack**2 * sq_dists_to_best <= sq_dists] = np.inf
    return selected


def _invert_norms(vectors: np.ndarray) -> np.ndarray:
    """Rescale each vector to the inverse square root of its norm, for neighbour selection.

    High-norm vectors dominate inner product searches, but would lie on the periphery of a graph
    built on Euclidean distance. This moves them near the centre, where most edges lead (based on
    Zhou et al., 2019).
    """
    scaled = vectors / np.abs(vectors).max()
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.maximum(norms, _MIN_NORM) ** 1.5


def _as_points(vectors: np.ndarray) -> np.ndarray:
    """Centre and scale vectors for float32, and append a padding row for the sentinel index."""
    scaled = vectors / np.abs(vectors).max()
    return np.pad(scaled - np.median(scaled, axis=0), ((0, 1), (0, 0))).astype(
        np.float32
    )


def _greedy_search(
    points: np.ndarray,
    bias: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's final beam and expanded points, minimizing `bias - inner product`.

    A beam entry packs cost, point and an expanded bit into one integer, so one sort merges beams.
    """
    sentinel = len(points) - 1
    empty_entry = (0x7FFFFFFF << 32) | (sentinel << 1) | _EXPANDED
    seen = np.zeros((len(queries), sentinel + 1), bool)
    seen[:, sentinel] = True
    beams = np.full((len(queries), beam_width), empty_entry)
    visited = []
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    while len(active):
        flat_indices = candidates + active[:, None] * (sentinel + 1)
        already_seen = seen.take(flat_indices)
        seen.put(flat_indices, True)
        costs = (
            bias.take(candidates)
            - (points.take(candidates, 0) @ queries[active, :, None])[:, :, 0]
        )
        bits = costs.view(np.int32).astype(np.int64)
        packed = (bits ^ (bits >> 31 & 0x7FFFFFFF)) << 32 | candidates << 1
        packed[already_seen] = empty_entry
        merged = np.sort(np.hstack([beams[active], packed]), axis=1)[:, :beam_width]
        rows = np.arange(len(active))
        best = (merged & _EXPANDED).argmin(axis=1)
        to_expand = merged[rows, best]
        merged[rows, best] |= _EXPANDED
        beams[active] = merged
        still_active = to_expand & _EXPANDED == 0
        active = active[still_active]
        to_expand = (to_expand[still_active] & 0xFFFFFFFF) >> 1
        visited.append(np.full(len(queries), sentinel))
        visited[-1][active] = to_expand
        candidates = graph[to_expand]
    return (beams & 0xFFFFFFFF) >> 1, np.column_stack(visited)


def _add_reverse_edges(
    points: np.ndarray,
    graph: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    slack: float,
) -> None:
    """Add reverse edges for the new nodes in place, pruning any neighbour lists that overflow."""
    sentinel = len(points) - 1
    capacity = graph.shape[1]
    targets = graph[new_nodes, :degree].ravel()
    order = np.argsort(targets, kind="stable")[: np.count_nonzero(targets != sentinel)]
    runs = run_bounds(targets[order])
    nodes = targets[order[runs[:-1]]]
    counts = np.diff(runs)
    incoming = np.full((len(nodes), counts.max()), sentinel, np.int32)
    incoming.put(
        concat_ranges(np.arange(len(nodes)) * counts.max(), counts),
        new_nodes[order // degree],
    )
    merged = np.sort(np.hstack([graph[nodes], incoming]), axis=1)
    graph[nodes] = merged[:, :capacity]
    overflow_rows = np.flatnonzero(merged[:, capacity] != sentinel)
    graph[nodes[overflow_rows], :degree] = robust_prune(
        points, nodes[overflow_rows], merged[overflow_rows], degree, slack
    )
    graph[nodes[overflow_rows], degree:] = sentinel


def _deduplicate_within_rows(rows: np.ndarray, sentinel: int) -> np.ndarray:
    rows = np.sort(rows, axis=1)
    rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = sentinel
    return rows
