"""Per-task Voronoi partitioning and set comparison for the metric join. See ``metric_join``."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from planwright.llm import arrays

MATRIX_COLUMNS = 4096
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class JaccardSpace:
    """A Jaccard metric space. Two sets match if their similarity is at least ``min_percent``."""

    min_percent: int

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("the similarity must lie above 0 and up to 100 percent")

    @property
    def radius(self) -> float:
        return 1 - self.min_percent / 100

    @property
    def reach(self) -> float:
        """The radius of a pivot's region, which is also the minimum distance between pivots.

        Closer pivots would have each other's members in their boundary windows. With a larger
        value, the windows would include sets that are disjoint from the pivot.
        """
        return max(0.0, min(0.5 + self.radius, 0.95 - self.radius))

    def place(self, tile: pa.Table, depth: int) -> pa.Table:
        """Partition a tile's members by pivot, or delta-encode them if the tile cannot be split.

        Rows with a non-zero ``draw`` are the candidate pivots.
        """
        tile = tile.sort_by("draw").combine_chunks()
        sets = tile["shingles"].chunk(0)
        sizes = tile["size"].to_numpy()
        candidates = np.flatnonzero(tile["draw"].to_numpy())
        overlaps = intersection_sizes(sets, np.arange(len(tile)), candidates)
        distances = 1 - overlaps / (sizes[:, None] + sizes[candidates] - overlaps)
        pivots: list[int] = []
        for candidate_index, row in enumerate(candidates):
            if (distances[row, pivots] > self.reach).all():
                pivots.append(candidate_index)

        members = tile.slice(0, candidates[0])
        if len(pivots) == 1 or tile["stalled"][0].as_py():
            return self._centred(members, sets.take(candidates))
        return self._voronoi(members, distances[: len(members), pivots], depth)

    def compare(self, tile_pair: pa.Table) -> pa.Table:
        """Find matching sets between tiles ``low`` and ``high``, which may be the same tile.

        Return one row per matched node, with its connected component's root and its link count.
        """
        tile_pair = tile_pair.sort_by("node").combine_chunks()
        nodes, copies, sizes, guest_levels, tiles = (
            tile_pair[name].to_numpy()
            for name in ("node", "copies", "size", "guest_levels", "tile")
        )
        left, right = (
            np.flatnonzero(tiles == tile_pair[side][0].as_py())
            for side in ("low", "high")
        )
        sets = tile_pair["shingles"].chunk(0)
        stored_sizes = sets.value_lengths().to_numpy().astype(np.int64)
        diff_sizes = (
            stored_sizes[left, None]
            + stored_sizes[right]
            - 2 * intersection_sizes(sets, left, right)
        )
        size_sums = sizes[left, None] + sizes[right]
        is_similar = 100 * (size_sums - diff_sizes) >= self.min_percent * (
            size_sums + diff_sizes
        )

        adjacency = np.zeros((len(tile_pair), len(tile_pair)), bool)
        adjacency[np.ix_(left, right)] = is_similar & (
            guest_levels[left, None] & guest_levels[right] == 0
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        n_links = adjacency @ copies
        components = pa.table(
            {
                "node": nodes,
                "root": nodes[_component_roots(adjacency)],
                "n_links": n_links,
            }
        )
        return components.filter(pa.array(n_links > 0))

    def _voronoi(
        self, members: pa.Table, distances: np.ndarray, depth: int
    ) -> pa.Table:
        """Assign each member a primary region and replicate it to each boundary window it is in."""
        outlier_cell = distances.shape[1]
        min_distances = distances.min(axis=1)
        primary_cells = np.where(
            min_distances <= self.reach, distances.argmin(axis=1), outlier_cell
        )
        limit = (
            np.minimum(min_distances + 2 * self.radius, self.reach + self.radius)
            + ROUNDING_TOLERANCE
        )
        replica_rows, replica_cells = np.nonzero(
            (distances <= limit[:, None])
            & (np.arange(outlier_cell) < primary_cells[:, None])
        )

        assigned = members.take(np.concatenate([np.arange(len(members)), replica_rows]))
        cells = np.concatenate([primary_cells, replica_cells]).astype(np.uint64)
        parent_hashes = arrays.splitmix64(
            ~assigned["region"].to_numpy().view(np.uint64)
        )
        is_replica = (np.arange(len(assigned)) >= len(members)).astype(np.int64)
        return _replace_columns(
            assigned,
            region=arrays.splitmix64(parent_hashes + cells).view(np.int64),
            guest_levels=assigned["guest_levels"].to_numpy() | is_replica << depth,
            parent_sets=assigned["n_sets"],
        )

    def _centred(self, members: pa.Table, sample: pa.Array) -> pa.Table:
        """Delta-encode each set against the sample's majority set, and flag the core members.

        This preserves the symmetric difference between any two members.
        """
        values, counts = np.unique(sample.flatten().to_numpy(), return_counts=True)
        centre = values[2 * counts > len(sample)]
        deltas = [
            np.setxor1d(shingles.values.to_numpy(), centre, assume_unique=True)
            for shingles in members["shingles"]
        ]
        delta_sizes = np.array([len(delta) for delta in deltas])
        distances = (
            2 * delta_sizes / (members["size"].to_numpy() + len(centre) + delta_sizes)
        )
        is_primary = members["guest_levels"].to_numpy() == 0
        return _replace_columns(
            members,
            shingles=pa.array(deltas, members["shingles"].type),
            core=is_primary & (distances < self.radius / 2 - ROUNDING_TOLERANCE),
        )


def intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets indexed by ``left`` and ``right``."""
    lengths = sets.value_lengths().to_numpy()
    values = sets.flatten().to_numpy()
    order = np.argsort(values)
    counts = np.diff(arrays.run_offsets(values[order]))
    rows = arrays.offsets_to_parent_indices(arrays.lengths_to_offsets(lengths))[order][
        np.repeat(counts > 1, counts)
    ]
    column_offsets = arrays.lengths_to_offsets(counts[counts > 1])

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(column_offsets) - 1, MATRIX_COLUMNS):
        bounds = column_offsets[start : start + MATRIX_COLUMNS + 1]
        incidence = np.zeros((len(sets), len(bounds) - 1), np.float32)
        incidence[
            rows[bounds[0] : bounds[-1]], arrays.offsets_to_parent_indices(bounds)
        ] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return np.where(left[:, None] == right, lengths[right], overlaps)


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = np.array([start] if roots[start] < 0 else [], np.int64)
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _replace_columns(table: pa.Table, **columns) -> pa.Table:
    return pa.table(
        {name: columns.get(name, table[name]) for name in table.column_names}
    )
