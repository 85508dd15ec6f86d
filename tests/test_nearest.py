"""Test that the nearest-neighbour join matches brute force regardless of partitioning."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perivox.operators import tiles
from perivox.operators.kdforest import KdForest, Positions
from perivox.operators.nearest import nearest_join, nearest_within
from perivox.operators.tiles import TILE, UNSPLIT_TILE, NeighborSearchSpec, plan_tiles
from perivox.settings import TASK_ROWS

coordinates = st.one_of(st.integers(-3, 3), st.floats(-1e9, 1e9))
positions_strategy = st.lists(
    st.tuples(coordinates, coordinates, coordinates, st.integers(0, 2)), max_size=60
)


def positions(rows, has_owner, tree=0):
    values = np.array(rows, dtype=np.float64).reshape(-1, 4)
    owner = values[:, 3].astype(np.int64) if has_owner else None
    return Positions(np.full(len(values), tree), values[:, :3].copy(), owner)


def brute_force_pairs(probes, members):
    """Return sorted (probe, squared distance, member) tuples for all eligible pairs."""
    return sorted(
        (p, sum(delta * delta for delta in members.xyz[m] - probes.xyz[p]), m)
        for p in range(len(probes.tree))
        for m in np.flatnonzero(members.tree == probes.tree[p])
        if probes.owner is None or probes.owner[p] != members.owner[m]
    )


@settings(deadline=None, database=None)
@given(positions_strategy, positions_strategy, st.integers(1, 4), st.booleans())
def test_forest_searches_equal_brute_force(member_rows, probe_rows, k, has_owner):
    members = positions(member_rows, has_owner)
    probes = positions(probe_rows, has_owner, 0 if member_rows else -1)
    forest = KdForest(members, leaf_size=3)
    all_pairs = brute_force_pairs(probes, members)

    result = forest.nearest(probes, k, np.arange(len(member_rows)))
    top_k = [
        pair
        for n, pair in enumerate(all_pairs)
        if n < k or all_pairs[n - k][0] != pair[0]
    ]
    assert list(zip(result.probe, result.squared, result.member)) == top_k

    batches = forest.within(probes, 3.0)
    pairs_in_radius = [
        pair for b in batches for pair in zip(b.probe, b.squared, b.member)
    ]
    assert sorted(pairs_in_radius) == [pair for pair in all_pairs if pair[1] <= 9]


def make_skewed_positions(rng, n_rows):
    """Generate positions with about half in group 0, a third identical and a few far outliers."""
    xyz = rng.integers(0, 30, (n_rows, 3)).astype(np.float64)
    xyz[rng.random(n_rows) < 1 / 3] = 7
    xyz[rng.random(n_rows) < 0.03] *= 1e6
    group = np.where(rng.random(n_rows) < 0.5, 0, rng.integers(1, 150, n_rows))
    return Positions(group, xyz, 2**60 + (rng.random(n_rows) < 0.1))


def make_positions_df(spark, points, id_col):
    columns = {
        id_col: np.arange(len(points.tree)),
        "g": points.tree,
        "owner": points.owner,
    }
    return spark.createDataFrame(pa.table(columns | dict(zip("xyz", points.xyz.T))))


SEARCH_CASES = [(["g"], 1, None), (["g"], 3, "owner"), ([], 1, "owner")]


@pytest.mark.parametrize("by, k, apart", SEARCH_CASES)
def test_join_equals_brute_force(spark, each_layout, by, k, apart):
    assert_join_equals_brute_force(spark, by, k, apart)


@pytest.mark.parametrize("by, k, apart", SEARCH_CASES)
def test_join_equals_brute_force_with_subdivided_tiles(spark, subdivided, by, k, apart):
    assert_join_equals_brute_force(spark, by, k, apart)


def assert_join_equals_brute_force(spark, join_keys, k, owner_col):
    rng = np.random.default_rng(3)
    sources = make_skewed_positions(rng, 700)
    targets = make_skewed_positions(rng, 400)
    dfs = make_positions_df(spark, sources, "s"), make_positions_df(spark, targets, "t")
    joined = nearest_join(*dfs, "s", "t", join_keys, k, owner_col)

    sides = [
        Positions(
            side.tree * len(join_keys), side.xyz, side.owner if owner_col else None
        )
        for side in (sources, targets)
    ]
    expected = {source: [] for source in range(700)}
    for source, sq_dist, target in brute_force_pairs(*sides):
        if len(expected[source]) < k:
            expected[source].append(
                (len(expected[source]) + 1, target, np.sqrt(sq_dist))
            )
    actual = {source: [] for source in range(700)}
    for row in joined.orderBy("neighbour_no").collect():
        actual[row.s].append((row.neighbour_no, row.t, row.distance_nm))
    assert actual == {
        source: rows or [(None, None, None)] for source, rows in expected.items()
    }


@pytest.mark.parametrize("sample_limit", [tiles.BROADCAST_SAMPLE_ROWS, 4_000, 200, 20])
def test_tile_sizes_are_bounded_for_skewed_groups_and_positions(
    spark, monkeypatch, sample_limit
):
    monkeypatch.setattr(tiles, "BROADCAST_SAMPLE_ROWS", sample_limit)
    rng = np.random.default_rng(4)
    probes = make_positions_df(spark, make_skewed_positions(rng, 90_000), "s")
    members = make_positions_df(
        spark, make_skewed_positions(rng, 30_000), "t"
    ).dropDuplicates(["g", "x", "y", "z"])
    spark.conf.set(TASK_ROWS, 1_000)
    try:
        tiling = plan_tiles(
            members, ["x", "y", "z"], ["g"], NeighborSearchSpec(k=1), probes, ["s"]
        )
    finally:
        spark.conf.unset(TASK_ROWS)

    assert (tiling.subdivision is not None) == (sample_limit <= 200)
    member_counts = dict(tiling.settle(members).groupBy(TILE).count().collect())
    probe_counts = dict(tiling.send(probes, ["s"]).groupBy(TILE).count().collect())
    assert member_counts.pop(UNSPLIT_TILE) == members.filter("g > 0").count()
    assert probe_counts.pop(UNSPLIT_TILE) == probes.filter("g > 0").count()
    assert max(member_counts.values()) < 2_000 and max(probe_counts.values()) < 6_000
    assert sum(probe_counts.values()) < 3 * 45_000


@pytest.mark.parametrize("radius", [0.0, 1.0, 3.0])
def test_radius_search_finds_targets_across_cell_boundaries(spark, radius):
    rng = np.random.default_rng(8)
    sources, targets = (
        Positions(rng.integers(0, 2, n), rng.integers(-5, 5, (n, 3)) * 1.0, np.zeros(n))
        for n in (500, 100)
    )
    dfs = make_positions_df(spark, sources, "s"), make_positions_df(spark, targets, "t")
    expected = dict.fromkeys(range(500), (None, None))
    for source, sq_dist, target in reversed(
        brute_force_pairs(sources._replace(owner=None), targets)
    ):
        if sq_dist <= radius**2:
            expected[source] = (target, np.sqrt(sq_dist))
    actual = nearest_within(*dfs, "s", "t", ["g"], radius).collect()
    assert sorted((row.s, (row.t, row.distance_nm)) for row in actual) == list(
        expected.items()
    )


@pytest.mark.parametrize("axes", [["size"], list("abcdefgh")])
def test_join_supports_custom_coordinate_columns(spark, each_layout, axes):
    sources, targets = (
        np.random.default_rng(1).integers(0, 9, (2, 300, len(axes))) * 1.0
    )
    dfs = [
        spark.createDataFrame(pa.table([np.arange(300), *coords.T], [id_col, *axes]))
        for id_col, coords in (("s", sources), ("t", targets))
    ]
    nearest = np.linalg.norm(sources[:, None] - targets, axis=2).argmin(axis=1)
    joined = nearest_join(*dfs, "s", "t", axes=axes)
    assert sorted(joined.select("s", "t").collect()) == list(enumerate(nearest))
