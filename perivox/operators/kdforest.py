"""Task-local neighbour search using NumPy k-d trees, vectorised over many small groups."""

import io
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Number of distances computed per NumPy step. Bounds memory regardless of point density.
BATCH_SIZE = 1 << 17

# Takes probes, nodes and their squared distances, and returns a mask of the nodes to visit.
SearchPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Positions(NamedTuple):
    """Points with `xyz` coordinates of any dimension and a `tree` index (negative if unassigned).

    If `owner` is set, searches exclude members that have the same owner as the probe.
    """

    tree: np.ndarray
    xyz: np.ndarray
    owner: np.ndarray | None = None

    def take(self, indices: np.ndarray) -> "Positions":
        return Positions(
            *(None if values is None else values[indices] for values in self)
        )

    def first_of_equals(self, ids: np.ndarray, k: int) -> np.ndarray:
        """Return row indices of the `k` lowest `ids` in each set of duplicates, sorted by tree."""
        keys = [
            values
            for values in (self.owner, *self.xyz.T, self.tree)
            if values is not None
        ]
        order = np.lexsort((ids, *keys))
        differs = np.any([key[order[k:]] != key[order[:-k]] for key in keys], axis=0)
        return np.concatenate([order[:k], order[k:][differs]])


class Pairs(NamedTuple):
    """Row indices of probes (query points) and members (indexed points), with squared distances."""

    probe: np.ndarray
    member: np.ndarray
    squared: np.ndarray


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(
        np.where(np.diff(values, prepend=0) != 0, indices, 0)
    )


class KdForest:
    """One balanced k-d tree per value of `members.tree`. Members must be sorted by tree.

    Nodes are stored in parallel arrays. Node `i` is the root of tree `i`, and the children of a
    node are `left` and `left + 1`. A leaf has a negative `left`.
    """

    def __init__(self, members: Positions, leaf_size: int = 16):
        xyz = members.xyz
        sizes = np.bincount(members.tree)
        owner = np.zeros(len(xyz), np.int8) if members.owner is None else members.owner
        order = np.arange(len(xyz))
        starts = np.cumsum(sizes) - sizes
        levels, n_nodes = [], 0
        while len(sizes) or not levels:
            slots, offsets = ranges(starts, sizes), np.cumsum(sizes) - sizes
            rows, node = order[slots], np.repeat(np.arange(len(sizes)), sizes)
            bounds = [
                ufunc.reduceat(values, offsets)
                for values in (xyz.take(rows, axis=0), owner[rows])
                for ufunc in (np.minimum, np.maximum)
            ]
            # Sort each node along its longest axis and split at the median.
            axis = np.argmax(bounds[1] - bounds[0], axis=1)
            by_value = np.argsort(xyz[rows, axis[node]])
            by_node = np.sort(node[by_value] * len(rows) + np.arange(len(rows))) % len(
                rows
            )
            order[slots] = rows[by_value[by_node]]
            half, is_internal = sizes // 2, sizes > leaf_size
            n_nodes += len(sizes)
            left = np.where(is_internal, n_nodes + 2 * (np.cumsum(is_internal) - 1), -1)
            levels.append(
                (starts, sizes, left, axis, xyz[order[starts + half], axis], *bounds)
            )
            starts = np.column_stack([starts, starts + half])[is_internal].ravel()
            sizes = np.column_stack([half, sizes - half])[is_internal].ravel()
        nodes = [np.concatenate(values) for values in zip(*levels)]
        self._start, self._size, self.left, self._axis, self._cut = nodes[:5]
        self._low, self._high, self._least_owner, self._most_owner = nodes[5:]
        self._depth, self._order = len(levels), order
        self._width = int(self._size[self.left < 0].max(initial=1))
        self._xyz = np.pad(xyz[order].T, [(0, 0), (0, self._width)]).copy()
        self._owner = np.pad(owner[order], (0, self._width))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "KdForest":
        forest = cls.__new__(cls)
        arrays = np.load(io.BytesIO(data))
        vars(forest).update(
            {name: arr if arr.ndim else arr.item() for name, arr in arrays.items()}
        )
        return forest

    def widen(self, leaf: np.ndarray, lower: Positions, upper: Positions) -> None:
        """Expand the bounds of leaves and their ancestors to cover extra rows they represent."""
        internal_nodes = np.flatnonzero(self.left >= 0)
        left = self.left[internal_nodes]
        for bounds, new_bounds, ufunc in (
            (self._low, lower.xyz, np.minimum),
            (self._high, upper.xyz, np.maximum),
            (self._least_owner, lower.owner, np.minimum),
            (self._most_owner, upper.owner, np.maximum),
        ):
            if new_bounds is not None:
                bounds[leaf] = ufunc(bounds[leaf], new_bounds)
                for _ in range(self._depth):
                    bounds[internal_nodes] = ufunc(bounds[left], bounds[left + 1])

    def maxima(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of `values` over each node's members."""
        boundaries = np.column_stack([self._start, self._start + self._size]).ravel()
        return np.maximum.reduceat(np.pad(values[self._order], (0, 1)), boundaries)[::2]

    def home(self, probes: Positions) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of probes assigned to a tree, and the leaf that each falls into."""
        probe = np.flatnonzero(probes.tree >= 0)
        return probe, self._descend(probes, probe)[0]

    def leaves_near(
        self,
        probes: Positions,
        radius: float,
        k: int = 0,
        worth: SearchPredicate | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of probes, leaves, and squared distances to the members of those leaves.

        Each probe visits its own leaf and any other that may contain a member within `radius` or,
        if `k` is set, one of its `k` nearest neighbours. Distances to excluded members are NaN.
        """
        sq_radius = np.full(len(probes.tree), float(radius) ** 2)
        active = np.flatnonzero(probes.tree >= 0)
        for probe in np.array_split(
            active, 1 + len(active) * self._width // BATCH_SIZE
        ):
            leaf, (split_probe, sibling, split_dist) = self._descend(probes, probe)
            yield probe, leaf, self._measure(probes, probe, leaf, sq_radius, k)
            in_range = split_dist * split_dist <= sq_radius[split_probe]
            stack = [(split_probe[in_range], sibling[in_range])]
            while stack:
                probe, node = stack.pop()
                if len(probe) * self._width > 2 * BATCH_SIZE:
                    stack += zip(np.array_split(probe, 2), np.array_split(node, 2))
                elif len(probe):
                    probe, node, split_dist = self._in_reach(
                        probes, probe, node, sq_radius, k
                    )
                    if worth is not None:
                        should_visit = worth(probe, node, split_dist)
                        probe = probe[should_visit]
                        node = node[should_visit]
                    is_internal = self.left[node] >= 0
                    children = self.left[node[is_internal], None] + [0, 1]
                    stack.append((np.repeat(probe[is_internal], 2), children.ravel()))
                    probe = probe[~is_internal]
                    leaf = node[~is_internal]
                    if len(probe):
                        yield probe, leaf, self._measure(
                            probes, probe, leaf, sq_radius, k
                        )

    def within(
        self,
        probes: Positions,
        radius: float,
        k: int = 0,
        worth: SearchPredicate | None = None,
    ) -> Iterator[Pairs]:
        """Yield batches of pairs within `radius`. With `k`, only the k nearest are guaranteed."""
        for probe, leaf, sq_dists in self.leaves_near(probes, radius, k, worth):
            row, slot = np.divmod(np.flatnonzero(sq_dists >= 0), self._width)
            yield Pairs(
                probe[row],
                self._order[self._start[leaf[row]] + slot],
                sq_dists[row, slot],
            )

    def nearest(
        self, probes: Positions, k: int, ids: np.ndarray, radius: float = np.inf
    ) -> Pairs:
        """Return each probe's `k` nearest neighbours, ordered by probe, distance and then `ids`."""

        def merge_top_k(batches: list[Pairs]) -> Pairs:
            probe, member, sq_dists = map(np.concatenate, zip(*batches))
            order = np.lexsort((ids[member], sq_dists, probe))
            order = order[positions_in_runs(probe[order]) < k]
            return Pairs(probe[order], member[order], sq_dists[order])

        candidates, n_new = [], 0
        for pairs in self.within(probes, radius, k):
            candidates.append(pairs)
            n_new += len(pairs.probe)
            if n_new > BATCH_SIZE + 2 * k * len(probes.tree):
                candidates, n_new = [merge_top_k(candidates)], 0
        return merge_top_k(candidates)

    def _descend(
        self, probes: Positions, probe: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each probe's leaf, and (probe, sibling, signed distance) per split visited."""
        node = probes.tree[probe].astype(np.int64)
        active, splits = np.arange(len(probe)), []
        while len(active) or not splits:
            active = active[self.left[node[active]] >= 0]
            active_probe = probe[active]
            active_node = node[active]
            split_dist = (
                probes.xyz[active_probe, self._axis[active_node]]
                - self._cut[active_node]
            )
            left = self.left[active_node]
            goes_right = split_dist >= 0
            node[active] = left + goes_right
            splits.append((active_probe, left + ~goes_right, split_dist))
        return node, [np.concatenate(values) for values in zip(*splits)]

    def _in_reach(
        self,
        probes: Positions,
        probe: np.ndarray,
        node: np.ndarray,
        sq_radius: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return in-range (probe, node, squared distance). May tighten `sq_radius` in place."""
        if probes.owner is not None:
            owner = probes.owner[probe]
            has_other_owner = (self._least_owner[node] != owner) | (
                self._most_owner[node] != owner
            )
            probe = probe[has_other_owner]
            node = node[has_other_owner]
        xyz = probes.xyz.take(probe, axis=0)
        below = self._low.take(node, axis=0) - xyz
        above = xyz - self._high.take(node, axis=0)
        # When filtering by owner, a bounding box is only guaranteed to hold one eligible member.
        if k == 1 or (k and probes.owner is None):
            max_sq_dist = _squared_length(np.minimum(below, above).T)
            np.minimum.at(
                sq_radius, probe, np.where(self._size[node] >= k, max_sq_dist, np.inf)
            )
        min_sq_dist = _squared_length(np.maximum(np.maximum(below, above), 0).T)
        in_range = min_sq_dist <= sq_radius[probe]
        return probe[in_range], node[in_range], min_sq_dist[in_range]

    def _measure(
        self,
        probes: Positions,
        probe: np.ndarray,
        leaf: np.ndarray,
        sq_radius: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return squared distances to each leaf's members. May tighten `sq_radius` in place."""
        start = self._start[leaf]
        sq_dists = _squared_length(
            sliding_window_view(values, self._width)[start] - origin[probe, None]
            for values, origin in zip(self._xyz, probes.xyz.T)
        )
        is_eligible = np.arange(self._width) < self._size[leaf, None]
        if probes.owner is not None:
            owners = sliding_window_view(self._owner, self._width)[start]
            is_eligible &= owners != probes.owner[probe, None]
        if k and k <= self._width:
            sorted_sq_dists = np.sort(np.where(is_eligible, sq_dists, np.inf), axis=1)
            np.minimum.at(sq_radius, probe, sorted_sq_dists[:, k - 1])
        return np.where(
            is_eligible & (sq_dists <= sq_radius[probe, None]), sq_dists, np.nan
        )


def _squared_length(deltas) -> np.ndarray:
    # Sum axes in the same order for members and bounding boxes so their distances compare exactly.
    return reduce(np.add, (delta * delta for delta in deltas))
