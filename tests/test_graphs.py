"""Test patches, label propagation, path lengths and lineage against plain Python searches."""

import heapq
import math

import numpy as np
import pyarrow as pa
import pytest

from perivox.operators.blocks import Block
from perivox.operators.graphs import connected_components, find_reachable_sinks
from perivox.operators.kdforest import KdForest
from perivox.operators.neighbourhoods import _relax_edges, with_nearest_seed, with_patch
from perivox.operators.tiles import NeighborSearchSpec
from perivox.plans import volume
from perivox.settings import TASK_ROWS
from tests import datasets
from tests.compare import run_reference_query, collect_rows


@pytest.fixture(scope="module")
def nodes(awkward_dir):
    """Return labelled nodes by id, each with `links` mapping neighbour ids to edge lengths."""
    rows = collect_rows(run_reference_query("volume_node_labels", awkward_dir))
    for node in rows:
        lengths = {
            other["level2_id"]: math.dist(
                [node[a] for a in "xyz"], [other[a] for a in "xyz"]
            )
            for other in rows
            if other["root_id"] == node["root_id"] and other is not node
        }
        node["links"] = {
            other: length for other, length in lengths.items() if length <= 7_000
        }
    return {node["level2_id"]: node for node in rows}


def dijkstra_shortest_paths(nodes, seeds, edge_cost):
    """Return (cost, seed) of the shortest path to each reachable node, by Dijkstra's algorithm."""
    best = {}
    heap = sorted((0, seed, seed) for seed in seeds)
    while heap:
        cost, seed, node = heapq.heappop(heap)
        if node not in best and cost < math.inf:
            best[node] = (cost, seed)
            for neighbour, length in nodes[node]["links"].items():
                heapq.heappush(
                    heap, (cost + edge_cost(node, neighbour, length), seed, neighbour)
                )
    return best


def test_path_across_many_tiles_leaves_few_scratch_tables(spark, tmp_path, monkeypatch):
    # Use an isolated scratch directory: other applications may be writing to the session's.
    monkeypatch.setattr("perivox.scratch.shared_folder", lambda _: str(tmp_path))
    coords = ["id * 3000D AS x", "0D AS y", "0D AS z"]
    chain = spark.range(1_500).selectExpr("id", "0 AS root", *coords)
    seeded = chain.selectExpr("*", "if(id = 0, id, NULL) AS seed")
    spark.conf.set(TASK_ROWS, 200)
    try:
        paths = with_nearest_seed(seeded, "seed", ["root"], 5_000.0)
    finally:
        spark.conf.unset(TASK_ROWS)
    assert (
        paths.filter("path = x").count() == 1_500
        and 0 < len(list(tmp_path.iterdir())) <= 6
    )


def test_patches_are_merged_across_subdivided_tiles(spark, subdivided):
    # Two roots lie on the same line, each in runs of 100 nodes separated by gaps.
    coords = ["(id DIV 2 + id DIV 200) * 3000D AS x", "0D AS y", "0D AS z"]
    vertices = spark.range(600).selectExpr("id", "id % 2 AS root", *coords)
    patches = with_patch(vertices, "id", ["root"], 5_000.0).select("id", "patch_id")
    assert sorted(patches.collect()) == [
        (id_, id_ // 200 * 200 + id_ % 2) for id_ in range(600)
    ]


def test_connected_components_handles_long_chains_in_any_order(spark):
    chains = np.random.default_rng(5).permutation(600).reshape(3, 200).tolist()
    edges = [sorted(edge) for chain in chains for edge in zip(chain, chain[1:])]
    components = connected_components(
        spark.createDataFrame(edges, "low long, high long")
    )
    assert sorted(map(tuple, components.collect())) == sorted(
        (id_, min(chain)) for chain in chains for id_ in chain if id_ != min(chain)
    )


def test_finds_reachable_sinks_through_long_chains_and_cycles(spark):
    edges = [(n, n + 1) for n in range(300)] + [
        (200, 10),
        (900, 901),
        (901, 900),
        (902, 902),
    ]
    sinks = find_reachable_sinks(spark.createDataFrame(edges, "start long, stop long"))
    assert sorted(map(tuple, sinks.collect())) == [
        (n, 300, 300 - n) for n in range(300)
    ]


def test_dense_point_cloud_forms_one_patch_without_all_pairs_edges(spark):
    coords = [
        f"pmod(hash(id, '{axis}'), 2000) + id DIV 60000 * 1e6 AS {axis}"
        for axis in "xyz"
    ]
    vertices = spark.range(60_003).selectExpr("id", "0 AS root", *coords)
    patches = with_patch(vertices, "id", ["root"], 5_000.0).groupBy("patch_id").count()
    assert dict(patches.collect()) == {0: 60_000, 60_000: 3}


def test_default_max_edge_length_is_inclusive(spark, tmp_path):
    soma_embedding = [9.0 * (label == "soma") for label in datasets.LABELS] + [0.0] * 58
    coords = [(0, 0), (3_000, 4_000), (3_000, 9_000), (3_000, 14_001)]
    data_dir = datasets.write_tables(
        tmp_path,
        level2_nodes=[(n, 1078, 1, x, y, 0, 1, 1) for n, (x, y) in enumerate(coords)],
        embedding_points=[(1, 943, 1, 0, 0, 0, soma_embedding)],
        **datasets.make_model_tables(),
    )
    paths = volume.soma_path_distance(spark, data_dir).select("level2_id", "path_nm")
    assert dict(paths.collect()) == {0: 0, 1: 5_000, 2: 10_000, 3: None}
    hops = volume.spread_labels(spark, data_dir).select("level2_id", "n_hops")
    assert dict(hops.collect()) == {1: 1, 2: 2, 3: None}


@pytest.mark.parametrize("count_links", [False, True])
@pytest.mark.parametrize("seed_share", [0, 0.3])
def test_propagation_in_dense_point_cloud_prunes_most_pairs(
    monkeypatch, count_links, seed_share
):
    n_vertices = 16_000
    pair_counts = []
    original_measure = KdForest._measure

    def spy_measure(*args):
        pair_counts.append((sq_dists := original_measure(*args)).size)
        return sq_dists

    monkeypatch.setattr(KdForest, "_measure", spy_measure)
    xyz = np.random.default_rng(2).uniform(0, 2_000, (3, n_vertices))
    ids = np.arange(n_vertices)
    is_seed = ids <= seed_share * n_vertices
    state = {
        "path": np.where(is_seed, 0, np.inf),
        "source": ids * is_seed,
        "changed": is_seed,
    }
    vertices = pa.table(dict(zip("xyz", xyz)) | state)
    groups = np.zeros(n_vertices, int)
    block = Block(vertices, groups, vertices[:0], groups[:0])
    path, source, _ = _relax_edges(
        block, NeighborSearchSpec(radius=5_000.0), count_links
    )

    distances = np.linalg.norm(xyz[:, is_seed] - xyz[:, -1:], axis=0)
    expected = (1, 0) if count_links else (distances.min(), distances.argmin())
    assert (path[-1], source[-1]) == pytest.approx(expected)
    assert sum(pair_counts) < n_vertices**2 / 8
