"""Fixed-radius neighbour graphs: contacts, connected components (patches) and shortest paths.

Edges are never shuffled. Each tile builds its own edges and solves its subproblem locally, and
Spark then merges the tiles of hot groups. Rows that share a position are first deduplicated into
one *site*, to avoid pairwise edges between duplicates.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt

from perivox.functions.geometry import AXES
from perivox.operators.blocks import Block, map_blocks, column_ddl
from perivox.operators.graphs import connected_components
from perivox.operators.kdforest import KdForest, Positions, positions_in_runs
from perivox.operators.ranking import top_k
from perivox.operators.skew import Lookup, lookup_join
from perivox.operators.tiles import (
    TILE,
    UNSPLIT_TILE,
    NeighborSearchSpec,
    TilePartitioner,
    plan_tiles,
)
from perivox.scratch import ScratchTable, materialise


def count_contacts(df: DataFrame, owner: str, radius: float) -> DataFrame:
    """Compute `n_contacts` and `min_distance_nm` per pair of owners with rows within the radius.

    The smaller of the two owner ids is in `low` and the larger in `high`.
    """
    site_key = [owner, *AXES]
    search_spec = NeighborSearchSpec(radius=radius, owner=owner)
    sites = df.groupBy(*site_key).count()
    partitioner = plan_tiles(sites, site_key, by=[], reach=search_spec)

    def count_block_contacts(block: Block) -> Iterator[pa.Table]:
        members = search_spec.positions(block.members, block.member_groups)
        probes = search_spec.positions(block.visitors, block.visitor_groups)
        member_counts = block.members["count"].to_numpy()
        probe_counts = block.visitors["count"].to_numpy()
        forest = KdForest(members)
        max_owner = forest.maxima(members.owner)

        def has_higher_owner(
            probe: np.ndarray, node: np.ndarray, _min_dist_sq: np.ndarray
        ) -> np.ndarray:
            return max_owner[node] > probes.owner[probe]

        for probe, member, dist_sq in forest.within(
            probes, radius, worth=has_higher_owner
        ):
            low = probes.owner[probe]
            high = members.owner[member]
            columns = [low, high, probe_counts[probe] * member_counts[member], dist_sq]
            pairs = pa.table(columns, ["low", "high", "n", "squared"]).filter(
                low < high
            )
            by_owners = pairs.group_by(["low", "high"], use_threads=False)
            yield by_owners.aggregate([("n", "sum"), ("squared", "min")])

    schema = ["low bigint", "high bigint", "n_sum bigint", "squared_min double"]
    join_sides = partitioner.settle(sites), partitioner.send(sites, site_key)
    return (
        map_blocks(
            *join_sides, [TILE], count_block_contacts, schema, partitioner.n_rows
        )
        .groupBy("low", "high")
        .agg(
            F.sum("n_sum").alias("n_contacts"),
            sqrt(F.min("squared_min")).alias("min_distance_nm"),
        )
    )


def with_patch(
    df: DataFrame, row_id: str, by: Sequence[str], radius: float
) -> DataFrame:
    """Add `patch_id`, the smallest id in the row's connected component within its group."""
    site_key = [*AXES, *by]
    search_spec = NeighborSearchSpec(radius=radius, owner="patch_id")
    sites = df.groupBy(*site_key).agg(F.min(row_id).alias("patch_id"))
    partitioner = plan_tiles(sites, site_key, by, NeighborSearchSpec(radius=radius))
    tiled_sites = partitioner.settle(sites)

    def label_components(block: Block) -> Iterator[pa.Table]:
        patch_ids = _min_connected_owner(
            search_spec.positions(block.members, block.member_groups), radius
        )
        yield block.members.drop("patch_id").append_column(
            "patch_id", pa.array(patch_ids)
        )

    def find_cross_tile_edges(block: Block) -> Iterator[pa.Table]:
        """Yield pairs of local components that connect once sites from other tiles are added."""
        groups = np.concatenate([block.member_groups, block.visitor_groups])
        combined = search_spec.positions(
            pa.concat_tables([block.members, block.visitors]), groups
        )
        combined = combined.take(np.argsort(groups)[np.count_nonzero(groups < 0) :])
        min_ids = _min_connected_owner(combined, radius)
        yield pa.table({"low": min_ids, "high": combined.owner}).filter(
            min_ids < combined.owner
        )

    schema = column_ddl(tiled_sites, [*site_key, TILE, "patch_id"])
    components = map_blocks(
        tiled_sites, None, [*by, TILE], label_components, schema, partitioner.n_rows
    )
    if partitioner.is_split:
        components = materialise(components)
        split_df = components.filter(col(TILE) != UNSPLIT_TILE)
        halo_df = _replicate_to_neighbour_tiles(partitioner, split_df, site_key)
        edges = map_blocks(
            split_df,
            halo_df,
            [*by, TILE],
            find_cross_tile_edges,
            ["low bigint", "high bigint"],
        )
        id_mapping = connected_components(edges).toDF("patch_id", "joined_id")
        components = lookup_join(components, id_mapping, ["patch_id"], "left")
        components = components.withColumn(
            "patch_id", coalesce("joined_id", "patch_id")
        )
    return Lookup.computed(components.select(*site_key, "patch_id")).join(df, site_key)


def with_nearest_seed(
    df: DataFrame,
    seed_id: str,
    by: Sequence[str],
    radius: float,
    count_links: bool = False,
) -> DataFrame:
    """Add `path`, the shortest-path cost to any seed, and that seed's id as `source`.

    Seeds are the rows whose `seed_id` is not null. An edge's weight is its length, or 1 with
    `count_links`. Ties go to the smaller id. Both columns are null where no seed is reachable.
    """
    # A row at a seed's position is still one hop away from it, so the two are different sites.
    df = df.withColumn("_is_seed", col(seed_id).isNotNull())
    site_key = [*AXES, *by, "_is_seed"]
    search_spec = NeighborSearchSpec(radius=radius)
    sites = df.groupBy(*site_key).agg(F.min(seed_id).alias("source"))
    partitioner = plan_tiles(sites, site_key, by, search_spec)
    state = partitioner.settle(sites).selectExpr(
        *site_key,
        TILE,
        "if(_is_seed, 0, double('inf')) AS path",
        "coalesce(source, 0) AS source",
        "_is_seed AS changed",
    )
    columns = state.columns
    schema = column_ddl(state, state.columns)

    def relax_block(block: Block) -> Iterator[pa.Table]:
        key_columns = block.members.select([*site_key, TILE]).columns
        yield pa.table(
            [*key_columns, *_relax_edges(block, search_spec, count_links)], columns
        )

    state = map_blocks(
        state, None, [*by, TILE], relax_block, schema, partitioner.n_rows
    )
    if partitioner.is_split:
        state = materialise(state)
        unsplit_df = state.filter(col(TILE) == UNSPLIT_TILE)
        split_df = state.filter(col(TILE) != UNSPLIT_TILE)
        state = unsplit_df.union(
            _propagate_across_tiles(partitioner, split_df, site_key, relax_block)
        )
    reachable = Lookup.computed(
        state.filter("path < double('inf')").select(*site_key, "path", "source")
    )
    return reachable.join(df, site_key, "left").drop("_is_seed")


def _propagate_across_tiles(
    partitioner: TilePartitioner,
    initial_df: DataFrame,
    site_key: list[str],
    relax_block: Callable[[Block], Iterator[pa.Table]],
) -> DataFrame:
    """Propagate the paths of changed sites across tile boundaries until convergence.

    Only tiles that receive a message are recomputed, and only improved sites are written. Update
    tables are compacted whenever two are of similar size, which keeps their number small.
    """
    keys = [*partitioner.by, TILE]
    schema = column_ddl(initial_df, initial_df.columns)
    updates: list[ScratchTable] = []

    def union_tables(tables: list[ScratchTable], *others: DataFrame) -> DataFrame:
        return reduce(DataFrame.union, [*others, *(table.rows for table in tables)])

    def keep_shortest(df: DataFrame) -> DataFrame:
        return top_k(df, site_key, ["path", "source"], 1).withColumn(
            "changed", lit(False)
        )

    def compute_updates(changed_df: DataFrame) -> DataFrame:
        messages = materialise(
            _replicate_to_neighbour_tiles(partitioner, changed_df, site_key)
        )
        active_tiles = messages.select(*keys).distinct()
        active_sites = keep_shortest(
            lookup_join(
                union_tables(updates, initial_df), active_tiles, keys, "left_semi"
            )
        )
        return map_blocks(active_sites, messages, keys, relax_block, schema).filter(
            "changed"
        )

    latest = ScratchTable(
        initial_df.sparkSession, partial(compute_updates, initial_df.filter("changed"))
    )
    while latest.n_rows:
        while len(updates) > 1 and updates[-2].n_rows < 2 * updates[-1].n_rows:
            pair = [updates.pop(), updates.pop()]
            updates.append(
                ScratchTable(
                    initial_df.sparkSession, partial(keep_shortest, union_tables(pair))
                )
            )
            for table in pair:
                table.free()
        updates.append(latest)
        latest = ScratchTable(
            initial_df.sparkSession, partial(compute_updates, latest.rows)
        )
    latest.free()
    return keep_shortest(union_tables(updates, initial_df))


def _replicate_to_neighbour_tiles(
    partitioner: TilePartitioner, tiled_sites: DataFrame, site_key: list[str]
) -> DataFrame:
    """Replicate each site to every tile within the search radius, excluding its own."""
    replicated = partitioner.send(
        tiled_sites.withColumnRenamed(TILE, "_home"), site_key
    )
    return replicated.filter(f"{TILE} <> _home").select(*tiled_sites.columns)


def _min_connected_owner(sites: Positions, radius: float) -> np.ndarray:
    """Return the smallest owner connected to each site through edges and shared owners.

    As in Boruvka's algorithm, each pass links a site only to the nearest one in another component.
    This at least halves the active components, and costs no more in dense regions.
    """
    owners, component = np.unique(sites.owner, return_inverse=True)
    parent = np.arange(len(owners))

    def find_roots(items: np.ndarray) -> np.ndarray:
        while (parent[items] != items).any():
            parent[items] = parent[parent[items]]
            items = parent[items]
        return items

    active_sites = sites._replace(owner=component)
    while len(active_sites.tree):
        edges = KdForest(active_sites).nearest(
            active_sites, 1, active_sites.owner, radius
        )
        left = active_sites.owner[edges.probe]
        right = active_sites.owner[edges.member]
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            left, right = find_roots(left), find_roots(right)
            left, right = left[left != right], right[left != right]
        active_sites = active_sites._replace(owner=find_roots(active_sites.owner)).take(
            edges.probe
        )
    return owners[find_roots(component)]


def _relax_edges(
    block: Block, search_spec: NeighborSearchSpec, count_links: bool
) -> list[np.ndarray]:
    """Relax edges until convergence and return the members' path, source and changed flag."""
    members = search_spec.positions(block.members, block.member_groups)
    path, source, changed = (
        block.members[name].to_numpy().copy() for name in ("path", "source", "changed")
    )
    forest = KdForest(members)

    def compute_upper_bounds() -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((source, path))
        worst = order[forest.maxima(np.argsort(order))]
        return path[worst], source[worst]

    # Upper bounds on (path, source) under each node of the forest. A sender prunes any subtree
    # whose bound it cannot improve, which avoids comparing all pairs in dense tissue.
    (worst_path, worst_source), n_since_update = compute_upper_bounds(), 0

    def relax_from(
        senders: Positions, sender_path: np.ndarray, sender_source: np.ndarray
    ) -> np.ndarray:
        nonlocal n_since_update
        order, updated_batches = np.lexsort((sender_source, sender_path)), []
        senders, sender_path, sender_source = (
            senders.take(order),
            sender_path[order],
            sender_source[order],
        )

        def extend_path(
            sender: np.ndarray, dist_sq: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return (
                sender_path[sender] + (1 if count_links else np.sqrt(dist_sq)),
                sender_source[sender],
            )

        def may_improve(
            sender: np.ndarray, node: np.ndarray, min_dist_sq: np.ndarray
        ) -> np.ndarray:
            return _is_better_path(
                *extend_path(sender, min_dist_sq), worst_path[node], worst_source[node]
            )

        for sender, member, dist_sq in forest.within(
            senders, search_spec.radius, worth=may_improve
        ):
            new_path, new_source = extend_path(sender, dist_sq)
            better = np.flatnonzero(
                _is_better_path(new_path, new_source, path[member], source[member])
            )
            better = better[
                np.lexsort((new_source[better], new_path[better], member[better]))
            ]
            best = better[positions_in_runs(member[better]) == 0]
            updated = member[best]
            path[updated], source[updated], changed[updated] = (
                new_path[best],
                new_source[best],
                True,
            )
            updated_batches.append(updated)
            n_since_update += len(member)
            if n_since_update >= len(path):
                worst_path[:], worst_source[:] = compute_upper_bounds()
                n_since_update = 0
        return np.unique(np.concatenate(updated_batches))

    halo = search_spec.positions(block.visitors, block.visitor_groups)
    relax_from(
        halo, block.visitors["path"].to_numpy(), block.visitors["source"].to_numpy()
    )
    frontier = np.flatnonzero(changed)
    while len(frontier):
        frontier = relax_from(members.take(frontier), path[frontier], source[frontier])
    return [path, source, changed]


def _is_better_path(
    new_path: np.ndarray, new_source: np.ndarray, path: np.ndarray, source: np.ndarray
) -> np.ndarray:
    return (new_path < path) | ((new_path == path) & (new_source < source))
