"""Split skewed groups of positions into bounded-size tiles, so no task gets a whole hot group.

As with Spark's range partitioning, boundaries are chosen from a sample. The sample affects only
load balance, never results. Most groups are small and stay unsplit; if they would overflow the
sample, Spark counts rows per group and filters them out. If the sample is still too large to
broadcast, a subsample defines coarse tiles. Tasks subdivide those using the full sample and store
the splits in a table, so tile size stays bounded regardless of row count.

A tile holds two kinds of rows. A *member* is a search candidate, assigned to the tile containing
its position. A *probe* (or visitor) is a query row, sent to every tile that could contain a match.
A tile with too many probes is replicated, and its probes are salted across the replicas.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, shiftright, struct

from perivox.functions.batched import batch_udf
from perivox.functions.geometry import AXES
from perivox.functions.numbers import uniform
from perivox.operators.blocks import Block, map_blocks, column_ddl
from perivox.operators.kdforest import KdForest, Positions, ranges
from perivox.operators.skew import Lookup, fixed_row_bytes
from perivox.scratch import materialise, materialise_with_metrics, scratch_scope
from perivox.settings import task_rows

TILE = "_tile"
# The TILE value for rows of an unsplit group.
UNSPLIT_TILE = -1

# Maximum number of sampled rows to collect and broadcast as k-d trees.
BROADCAST_SAMPLE_ROWS = 1_000_000
SAMPLES_PER_TILE = 64
MIN_SAMPLES_PER_TILE = 16
SAMPLES_PER_HOTSPOT = 3
PROBES_PER_MEMBER = 4
# Larger tiles have less boundary overhead, so they may exceed `task_rows` as long as every core
# still gets several.
TILES_PER_CORE = 8
MAX_TILE_GROWTH = 8


@dataclass(frozen=True)
class NeighborSearchSpec:
    """Search criteria for a probe: its `k` nearest members, or all members within `radius`.

    If `owner` is set, members with the same value as the probe in that column are excluded.
    `axes` are the coordinate columns, in any number of dimensions.
    """

    k: int = 0
    radius: float = float("inf")
    owner: str | None = None
    axes: Sequence[str] = AXES

    @property
    def columns(self) -> list[str]:
        return [*self.axes, self.owner] if self.owner else list(self.axes)

    def positions(self, table: pa.Table, tree: np.ndarray | None = None) -> Positions:
        """Convert `table` to positions with the given tree indices, defaulting to tree 0."""
        xyz = np.column_stack([table[axis].to_numpy() for axis in self.axes])
        tree = np.zeros(len(table), np.int64) if tree is None else tree
        return Positions(
            tree, xyz, table[self.owner].to_numpy() if self.owner else None
        )


@dataclass(frozen=True)
class _Router:
    """Maps positions to tiles: the leaves of a k-d tree over each hot group's sampled members."""

    forest: KdForest
    reach: NeighborSearchSpec
    copies: np.ndarray

    @classmethod
    def over(
        cls, members: Positions, reach: NeighborSearchSpec, leaf_size: float
    ) -> "_Router":
        forest = KdForest(members, int(leaf_size))
        return cls(forest, reach, np.ones(len(forest.left), np.int64))

    @classmethod
    def stored(
        cls, forest: pa.Scalar, copies: pa.Scalar, reach: NeighborSearchSpec
    ) -> "_Router":
        return cls(KdForest.from_bytes(forest.as_py()), reach, copies.values.to_numpy())

    def with_copies_for(self, probes: Positions, capacity: float) -> "_Router":
        """Return a router with enough tile replicas that each gets at most `capacity` probes."""
        load = (
            np.bincount(self.visits(probes)[1], minlength=len(self.copies)) / capacity
        )
        return replace(self, copies=np.ceil(load).clip(1).astype(np.int64))

    def widen(self, bounds: pa.Table) -> None:
        """Expand leaves to the bounds from `_compute_tile_bounds`, which makes routing exact."""
        leaf = np.searchsorted(np.cumsum(self.copies), bounds[TILE].to_numpy(), "right")
        lower, upper = (
            pa.Table.from_struct_array(bounds[side]) for side in ("least", "most")
        )
        self.forest.widen(
            leaf, self.reach.positions(lower), self.reach.positions(upper)
        )

    def visits(self, probes: Positions) -> tuple[np.ndarray, np.ndarray]:
        """Return paired row and leaf indices for every leaf that each probe must search."""
        batches = self.forest.leaves_near(probes, self.reach.radius, self.reach.k)
        row, leaf = map(np.concatenate, zip(*(batch[:2] for batch in batches)))
        order = np.argsort(row, kind="stable")
        return row[order], leaf[order]

    def tiles(self, positions: Positions, salts: np.ndarray | None) -> pa.ListArray:
        """Return the tile IDs for each row.

        With `salts`, pick one replica of each tile to search. Otherwise, return all replicas of
        the tile containing the row.
        """
        first_replica = np.cumsum(self.copies) - self.copies
        if salts is None:
            row, leaf = self.forest.home(positions)
            row = np.repeat(row, self.copies[leaf])
            tile = ranges(first_replica[leaf], self.copies[leaf])
        else:
            row, leaf = self.visits(positions)
            tile = first_replica[leaf] + (salts[row] * self.copies[leaf]).astype(
                np.int64
            )
        offsets = np.searchsorted(row, np.arange(len(positions.tree) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), tile.astype(np.int32))


@dataclass(frozen=True)
class _Subdivision:
    """A table of second-level `routers`, one per oversized `_coarse` tile or unsplit group.

    The upper 32 bits of a tile ID hold the coarse tile ID plus one.
    """

    routers: DataFrame
    keys: list[str]
    reach: NeighborSearchSpec
    # Number of salt buckets per coarse tile. Each gets a replica of the tile's router.
    n_parts: int
    n_rows: float

    def route(self, df: DataFrame, probe_ids: Sequence[str] | None) -> DataFrame:
        """Route rows from coarse to fine tiles: as probes if given `probe_ids`, else as members."""
        reach = self.reach
        passthrough_cols = df.drop(TILE).columns

        def with_tile_column(table: pa.Table, tile: np.ndarray) -> pa.Table:
            return table.select(passthrough_cols).append_column(TILE, pa.array(tile))

        def assign_tiles(block: Block) -> Iterator[pa.Table]:
            groups = block.visitor_groups
            coarse = block.visitors["_coarse"].to_numpy()
            base_tile = coarse + 1 << 32
            default_tile = np.where(coarse == UNSPLIT_TILE, UNSPLIT_TILE, base_tile)
            yield with_tile_column(block.visitors, default_tile).filter(groups < 0)
            for group in np.unique(groups[groups >= 0]):
                forest, copies = (
                    block.members[name][group] for name in ("_forest", "_copies")
                )
                rows = block.visitors.filter(groups == group)
                salts = rows["_draw"].to_numpy() if probe_ids else None
                tiles = _Router.stored(forest, copies, reach).tiles(
                    reach.positions(rows), salts
                )
                tile_ids = base_tile[groups == group][
                    0
                ] + tiles.values.to_numpy().astype(np.int64)
                yield with_tile_column(
                    rows.take(tiles.value_parent_indices()), tile_ids
                )

        ids = probe_ids or reach.columns
        salted = df.select(
            *passthrough_cols,
            col(TILE).cast("long").alias("_coarse"),
            (uniform("part", 0, ids) * self.n_parts).cast("int").alias("_part"),
            uniform("copy", 1, ids).alias("_draw"),
        )
        replicas = self.routers.selectExpr(
            "*", f"explode(sequence(0, {self.n_parts - 1})) AS _part"
        )
        schema = [*column_ddl(df, passthrough_cols), f"{TILE} bigint"]
        return map_blocks(
            replicas, salted, [*self.keys, "_part"], assign_tiles, schema, self.n_rows
        )

    def widened(self, members: DataFrame) -> "_Subdivision":
        """Return a copy with leaves expanded to cover `members`, which must have coarse tiles."""
        reach, by = self.reach, self.keys[:-1]

        @batch_udf("binary")
        def expand_leaves(
            forests: pa.Array, copies: pa.Array, bounds: pa.Array
        ) -> pa.Array:
            results = forests.to_pylist()
            for i in np.flatnonzero(bounds.is_valid()):
                router = _Router.stored(forests[i], copies[i], reach)
                router.widen(pa.Table.from_struct_array(bounds[i].values))
                results[i] = router.forest.to_bytes()
            return pa.array(results, pa.binary())

        bounds = (
            _compute_tile_bounds(self.route(members, None), by, reach)
            .groupBy(*by, (shiftright(TILE, 32) - 1).alias("_coarse"))
            .agg(
                expr(
                    f"collect_list(struct({TILE} % {1 << 32} AS {TILE}, least, most)) extents"
                )
            )
        )
        routers = self.routers.join(bounds, self.keys, "left")
        routers = routers.withColumn(
            "_forest", expand_leaves("_forest", "_copies", "extents")
        )
        return replace(self, routers=materialise(routers.drop("extents")))


@dataclass(frozen=True)
class TilePartitioner:
    """Assigns TILE to each group's members and probes. Tile IDs are unique within a group."""

    by: Sequence[str] = ()
    # Maps each hot group's key to its tree index in the router.
    trees: Lookup | None = None
    router: _Router | None = None
    # Whether there are hotspots: many members at one position, which no split can separate.
    has_piles: bool = False
    # Estimated total row count of members and probes.
    n_rows: float = 0
    subdivision: _Subdivision | None = None

    @property
    def is_split(self) -> bool:
        """Whether any group's members may span several tiles, so results must be merged."""
        has_splits = self.router is not None and bool(
            (self.router.forest.left >= 0).any()
        )
        return has_splits or self.subdivision is not None

    @property
    def lists_split_groups(self) -> bool:
        """Whether some groups are split and `trees` is a small lookup containing all of them."""
        is_listed = bool(self.by) and self.is_split and self.subdivision is None
        return is_listed and self.trees.is_short_list

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into hot-group rows and the rest. `trees` is broadcast, so must be small."""
        hot_groups = broadcast(self.trees.table)
        keys = list(self.by)
        hot, unsplit = (
            df.join(hot_groups, keys, how) for how in ("left_semi", "left_anti")
        )
        return hot.selectExpr(*df.columns), unsplit.selectExpr(*df.columns)

    def settle(self, members: DataFrame) -> DataFrame:
        """Assign each member to its tile, emitting one row per tile replica."""
        return self._route(members, None)

    def send(self, probes: DataFrame, ids: Sequence[str]) -> DataFrame:
        """Emit each probe once for its containing tile and once per other tile in search range."""
        return self._route(probes, ids)

    def _route(self, df: DataFrame, probe_ids: Sequence[str] | None) -> DataFrame:
        routed = self._route_by_broadcast(df, probe_ids)
        return self.subdivision.route(routed, probe_ids) if self.subdivision else routed

    def _route_by_broadcast(
        self, df: DataFrame, probe_ids: Sequence[str] | None
    ) -> DataFrame:
        router = self.router
        if router is None:
            return df.withColumn(TILE, lit(UNSPLIT_TILE))
        names = router.reach.columns

        @batch_udf("array<int>")
        def assign_tiles(tree: pa.Array, *columns: pa.Array) -> pa.Array:
            table = pa.table(columns[: len(names)], names)
            salts = columns[-1].to_numpy() if len(columns) > len(names) else None
            return router.tiles(
                router.reach.positions(table, tree.fill_null(-1).to_numpy()), salts
            )

        if self.by:
            with_tree = self.trees.join_as_hot_list(
                df, self.by, task_rows(df.sparkSession)
            )
        else:
            with_tree = df.withColumn("_tree", lit(0))
        salt_cols = [uniform("copy", 0, probe_ids)] if probe_ids else []
        return (
            with_tree.withColumn("_tiles", assign_tiles("_tree", *names, *salt_cols))
            .selectExpr(*df.columns, f"explode_outer(_tiles) AS {TILE}")
            .fillna({TILE: UNSPLIT_TILE})
        )


class _Sample:
    """Members and probes sampled at the same `rate`. `rows.tree` holds their group indices.

    `rate` equals `full_rate`, the rate needed for the target tile size, unless that would yield
    too many rows.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], reach: NeighborSearchSpec):
        self.rate = self.full_rate = min(
            1.0, SAMPLES_PER_TILE / task_rows(df.sparkSession)
        )
        df = df.filter(f"_draw < {self.rate}D")
        self.table = df.limit(BROADCAST_SAMPLE_ROWS + 1).toArrow()
        self.n_rows = len(self.table) / self.rate
        if len(self.table) > BROADCAST_SAMPLE_ROWS:
            with scratch_scope():
                self._keep_to_large_groups(df, by)
        group = np.zeros(len(self.table), np.int64)
        for key in by:
            codes = (
                self.table[key].combine_chunks().dictionary_encode().indices.to_numpy()
            )
            group = np.unique(group * len(group) + codes, return_inverse=True)[1]
        self.rows = reach.positions(self.table, group)
        self.is_member = np.asarray(self.table["_is_member"], dtype=bool)

    def _keep_to_large_groups(self, sampled: DataFrame, by: Sequence[str]) -> None:
        """Filter the sample to groups that may need tiling, and downsample if still too large."""
        sampled, (n_sampled,) = materialise_with_metrics(sampled, "count(1)")
        self.n_rows = n_sampled / self.rate
        if by:
            is_large = col("count") > self.rate * task_rows(sampled.sparkSession)
            large_groups = Lookup.computed(
                sampled.groupBy(*by).count().filter(is_large)
            )
            sampled = large_groups.join(sampled, by, "left_semi")
        self.rate *= min(1.0, BROADCAST_SAMPLE_ROWS / max(sampled.count(), 1))
        self.table = sampled.filter(f"_draw < {self.rate}D").toArrow()


def plan_tiles(
    members: DataFrame,
    member_ids: Sequence[str],
    by: Sequence[str],
    reach: NeighborSearchSpec,
    probes: DataFrame | None = None,
    probe_ids: Sequence[str] = (),
) -> TilePartitioner:
    """Sample members and probes by ID and build a tile partitioner. Positions must be finite."""
    columns = [*by, *reach.columns]
    sampled = _sample_rows(members, member_ids, columns, is_member=True)
    if probes is not None:
        sampled = sampled.union(
            _sample_rows(probes, probe_ids, columns, is_member=False)
        )
    sample = _Sample(sampled, by, reach)
    members = members.select(*columns)
    tile_rows = _members_per_tile(members.sparkSession, sample)
    capacity = max(tile_rows * sample.rate, MIN_SAMPLES_PER_TILE)
    tiling = _build_broadcast_partitioner(members, sample, by, reach, capacity)
    n_parts = math.ceil(capacity / (tile_rows * sample.rate))
    if sample.rate == sample.full_rate or n_parts == 1:
        return tiling
    capacity = max(tile_rows * sample.full_rate, MIN_SAMPLES_PER_TILE)
    sampled = sampled.filter(f"_draw < {sample.full_rate}D")
    positions, has_hotspots = _sample_distinct_positions(
        sampled.filter("_is_member"), by, reach
    )
    routers = _split_hot_tiles(
        tiling, positions, sampled.filter("NOT _is_member"), reach, capacity
    )
    subdivision = _Subdivision(routers, [*by, "_coarse"], reach, n_parts, sample.n_rows)
    subdivision = subdivision.widened(
        tiling.settle(members.distinct() if has_hotspots else members)
    )
    return replace(tiling, has_piles=has_hotspots, subdivision=subdivision)


def _sample_rows(
    df: DataFrame, ids: Sequence[str], columns: list[str], is_member: bool
) -> DataFrame:
    with_draw = df.withColumn("_draw", uniform("tiling", 0, ids))
    return with_draw.selectExpr(*columns, f"{is_member} AS _is_member", "_draw")


def _members_per_tile(spark: SparkSession, sample: _Sample) -> float:
    n_tiles = spark.sparkContext.defaultParallelism * TILES_PER_CORE
    avg_tile_rows = sample.is_member.sum() / sample.rate / n_tiles
    return np.clip(avg_tile_rows, task_rows(spark), MAX_TILE_GROWTH * task_rows(spark))


def _build_broadcast_partitioner(
    members: DataFrame,
    sample: _Sample,
    by: Sequence[str],
    reach: NeighborSearchSpec,
    capacity: float,
) -> TilePartitioner:
    """Build tiles sized for `capacity` members of the collected sample. Routing is shuffle-free."""
    group = sample.rows.tree
    is_member = sample.is_member
    has_hotspots = (
        len(_deduplicate_positions(sample.rows, is_member, SAMPLES_PER_HOTSPOT)) > 0
    )
    is_hot = _hot_group_mask(group, is_member, capacity)
    if not is_hot.any():
        return TilePartitioner(by, has_piles=has_hotspots, n_rows=sample.n_rows)

    rows = sample.rows._replace(tree=np.where(is_hot, np.cumsum(is_hot) - 1, -1)[group])
    first_rows = np.unique(group, return_index=True)[1][is_hot]
    trees = sample.table.append_column("_tree", pa.array(rows.tree)).select(
        [*by, "_tree"]
    )
    # Downsample to only as many rows as are needed to build the trees.
    leaf_size = min(capacity, SAMPLES_PER_TILE)
    is_sampled = sample.table["_draw"].to_numpy() < sample.rate * leaf_size / capacity
    positions = _select_tree_positions(
        rows, is_member & is_sampled & (rows.tree >= 0), first_rows
    )
    router = _Router.over(positions, reach, leaf_size)
    hot_groups = members.sparkSession.createDataFrame(trees.take(first_rows))
    hot_groups = Lookup(hot_groups, len(first_rows) * fixed_row_bytes(hot_groups))
    tiling = TilePartitioner(by, hot_groups, router, has_hotspots, sample.n_rows)
    if tiling.is_split:
        router.widen(_compute_tile_bounds(tiling.settle(members), [], reach).toArrow())
    router = router.with_copies_for(rows.take(~is_member), capacity * PROBES_PER_MEMBER)
    return replace(tiling, router=router)


def _sample_distinct_positions(
    members: DataFrame, by: Sequence[str], reach: NeighborSearchSpec
) -> tuple[DataFrame, bool]:
    """Deduplicate sampled members by group and position, and report whether hotspots exist."""
    positions = members.groupBy(*by, *reach.axes).agg(
        F.min(struct(*members.columns)).alias("_first"), count("*").alias("_n")
    )
    positions, (max_count,) = materialise_with_metrics(positions, "ifnull(max(_n), 0)")
    return positions.select("_first.*"), max_count >= SAMPLES_PER_HOTSPOT


def _split_hot_tiles(
    coarse: TilePartitioner,
    members: DataFrame,
    probes: DataFrame,
    reach: NeighborSearchSpec,
    capacity: float,
) -> DataFrame:
    """Build a router for each coarse tile or unsplit group whose sample is over `capacity`."""
    keys = [*coarse.by, "_coarse"]
    sample = coarse.settle(members).unionByName(coarse.send(probes, ["_draw"]))
    sample = sample.withColumn("_coarse", col(TILE).cast("long"))

    def build_routers(block: Block) -> Iterator[pa.Table]:
        groups = block.member_groups
        is_member = np.asarray(block.members["_is_member"], bool)
        for group in np.flatnonzero(_hot_group_mask(groups, is_member, capacity)):
            table = block.members.filter(groups == group)
            member_mask = is_member[groups == group]
            rows = reach.positions(table)
            router = _Router.over(
                _select_tree_positions(rows, member_mask, np.array([0])),
                reach,
                capacity,
            )
            router = router.with_copies_for(
                rows.take(~member_mask), capacity * PROBES_PER_MEMBER
            )
            columns = [
                *table.select(keys)[:1].columns,
                [router.forest.to_bytes()],
                [router.copies],
            ]
            yield pa.table(columns, [*keys, "_forest", "_copies"])

    schema = [*column_ddl(sample, keys), "_forest binary", "_copies array<bigint>"]
    return materialise(map_blocks(sample, None, keys, build_routers, schema))


def _hot_group_mask(
    groups: np.ndarray, is_member: np.ndarray, capacity: float
) -> np.ndarray:
    n_members = np.bincount(groups, is_member)
    n_probes = np.bincount(groups, ~is_member)
    return (n_members > capacity) | (n_probes > capacity * PROBES_PER_MEMBER)


def _select_tree_positions(
    rows: Positions, mask: np.ndarray, fallback_rows: np.ndarray
) -> Positions:
    """Return the distinct positions in `mask`. An empty tree gets one leaf from a fallback row."""
    mask = mask.copy()
    mask[fallback_rows[~np.isin(rows.tree[fallback_rows], rows.tree[mask])]] = True
    return rows.take(_deduplicate_positions(rows, mask))


def _deduplicate_positions(
    rows: Positions, mask: np.ndarray, min_count: int = 1
) -> np.ndarray:
    """Return one index per position with at least `min_count` rows in `mask`, ordered by tree."""
    indices = np.flatnonzero(mask)
    keys = np.column_stack([rows.tree[indices], rows.xyz[indices]])
    _, first, counts = np.unique(keys, axis=0, return_index=True, return_counts=True)
    return indices[first[counts >= min_count]]


def _compute_tile_bounds(
    members: DataFrame, by: Sequence[str], reach: NeighborSearchSpec
) -> DataFrame:
    """Compute the per-column minimum (`least`) and maximum (`most`) over each tile's members."""
    lower = struct(*[F.min(name).alias(name) for name in reach.columns]).alias("least")
    upper = struct(*[F.max(name).alias(name) for name in reach.columns]).alias("most")
    return (
        members.groupBy(*by, TILE).agg(lower, upper).filter(col(TILE) != UNSPLIT_TILE)
    )
