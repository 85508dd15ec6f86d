"""Uploaded points, proofreading edits and new versions, on cases worked out by hand."""

import math
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from perivox.plain_sql import get_reference_sql
from perivox.plans import box_job, composition, ingest, revisions, runs, versions
from perivox.settings import DEFAULTS
from perivox.sources.box_store import BoxStore
from perivox.sources.keyed_table import KeyedTable
from perivox.sources.tables import SCHEMAS, Tables
from tests import datasets
from tests.compare import assert_results_equal, run_reference_query, run_sql
from tests.datasets import hours_after_start, write_tables

SETTINGS_1D = replace(DEFAULTS, embedding_width=1)
# The one embedding value is the log odds of being axon. The revised model wants it to exceed 1.
MODELS = [
    ("base", 0, "axon", 0.0, [1.0]),
    ("base", 1, "glia", 0.0, [0.0]),
    ("revised", 0, "glia", 1.0, [0.0]),
    ("revised", 1, "axon", 0.0, [1.0]),
]
BOXES = [
    (0, "branch", 0, 0, 0, 40_000, 800, 800),
    (1, "far", 80_000, 0, 0, 96_000, 800, 800),
]


def point(point_id, root, x, value, version=943):
    return point_id, version, root, x, 0, 0, [value]


def make_node(level2_id, root, x, size=10, version=1078):
    return level2_id, version, root, x, 0, 0, size, 1


def targets(*pairs):
    return [(line_no, root, box) for line_no, (box, root) in enumerate(pairs)]


def collect_by_node_id(rows, *columns):
    return {
        row.level2_id: tuple(row[name] for name in columns) for row in rows.collect()
    }


def test_the_latest_upload_replaces_the_points_at_its_position(spark, tmp_path):
    def upload(name, hour, *lines):
        return (
            f"embeddings/{name}.csv",
            hours_after_start(hour),
            "\n".join(["root_id,x,y,z,0", *lines]),
        )

    data_dir = write_tables(
        tmp_path / "in",
        boxes=BOXES,
        box_targets=targets((0, 1), (0, 2), (1, 3)),
        embedding_points=[
            *[
                point(n, 1, 0, 2.0, version)
                for n, version in enumerate([943, 943, 1078])
            ],
            point(3, 1, 100, 1.0),
            point(4, 3, 80_000, 1.0),
        ],
        level2_nodes=[
            make_node(11, 1, 0),
            make_node(21, 2, 20_000),
            make_node(31, 3, 80_000),
        ],
        classifiers=MODELS,
        inbox_files=[
            upload("b", 2, "1,0,0,0,5", "1,-0.0,0,0,-9", "junk", "2,20000,0,0,3")
        ],
    )
    wanted = {11: (2, "glia", 1), 21: (1, "axon", 1), 31: (1, "axon", 0)}
    for arrival in ([], [upload("a", 2, "1,0,0,0,9"), upload("z", 1, "1,0,0,0,9")]):
        datasets.add_rows(data_dir, "inbox_files", arrival)
        nodes = ingest.merge_uploaded_points(
            spark, data_dir, f"{tmp_path}/out", SETTINGS_1D
        )
        assert (
            collect_by_node_id(nodes, "n_points", "pred_label", "n_uploaded") == wanted
        )

    ledger = BoxStore(spark, f"{tmp_path}/out").ledger()
    assert dict(ledger.select("box_id", "finished_in").collect()) == {0: 2, 1: 1}
    table = KeyedTable(spark, f"{tmp_path}/out/points", ["point_id"])
    ids = [row.point_id for row in table.read().collect()]
    assert len(set(ids)) == len(ids) == 5 and {2, 3, 4} < set(ids)
    assert table.log.read("rejected").first().rejected_line == "junk"


def test_a_new_point_gets_another_id_if_its_own_is_taken(spark):
    uploads = spark.range(3).selectExpr(
        "0 AS modified_at", "'a' AS file_path", "id AS line_no"
    )
    first = ingest._assign_point_ids(uploads, spark.range(0).toDF("point_id"))
    second = ingest._assign_point_ids(uploads, first.filter("line_no = 1"))
    assert first.union(second).select("point_id").distinct().count() == 4


def test_retired_ids_label_the_nodes_of_their_descendants(spark, tmp_path):
    # Root 1 was split into 3 and 4, and 2 was merged with 4 into 5. Roots 8 and 9 only swap ids.
    edits = [(1, 3), (1, 4), (4, 5), (2, 5), (8, 9), (9, 8)]
    data_dir = write_tables(
        tmp_path / "in",
        boxes=BOXES,
        box_targets=targets((0, 1), (0, 2), (0, 3), (0, 8)),
        embedding_points=[
            point(1, 1, 100, -5.0),
            point(2, 3, 0, 1.0),
            point(3, 1, 19_000, 1.0),
            point(4, 2, 1_000, 1.0),
            point(5, 8, 30_000, 1.0),
        ],
        level2_nodes=[
            make_node(31, 3, 0),
            make_node(51, 5, 20_000),
            make_node(81, 8, 30_000),
        ],
        classifiers=MODELS,
        root_edits=[
            (n, old, new, "merge", hours_after_start(n))
            for n, (old, new) in enumerate(edits)
        ],
    )
    nodes = versions.reconciled_run(spark, data_dir, f"{tmp_path}/out", SETTINGS_1D)
    assert collect_by_node_id(
        nodes, "n_points", "pred_label", "n_rehomed", "previous_label"
    ) == {
        31: (2, "glia", 1, "axon"),
        51: (1, "axon", 1, None),
        81: (1, "axon", 0, "axon"),
    }
    rejects = BoxStore(spark, f"{tmp_path}/out").log.read(runs.REJECTS).collect()
    assert {row[:2] for row in rejects} == {
        ("target_unresolved", 8),
        ("point_unresolved", 5),
    }


def recompute_labels_with_sql(data_dir, folder, **changed):
    """The labelled nodes by plain SQL, with some tables replaced by the results of statements."""
    folder.mkdir()
    for name in SCHEMAS:
        rows = run_sql(changed.get(name, f"FROM {name}"), data_dir)
        pq.write_table(rows, folder / f"{name}.parquet")
    return run_reference_query("labelled_nodes", str(folder))


def test_rescoring_relabels_from_the_stored_matches(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        boxes=BOXES,
        box_targets=targets((0, 1)),
        embedding_points=[
            point(1, 1, 0, 0.5),
            point(2, 1, 10_000, 1.0),
            point(3, 1, 20_000, 3.0),
        ],
        level2_nodes=[make_node(11 + n, 1, 10_000 * n) for n in range(4)],
        classifiers=MODELS,
    )
    rescored = revisions.rescore_with_new_model(spark, data_dir, settings=SETTINGS_1D)
    assert collect_by_node_id(
        rescored, "axon_posterior", "pred_label", "previous_label", "changed"
    ) == {
        11: (pytest.approx(1 / (1 + math.exp(0.5))), "glia", "axon", True),
        12: (0.5, "glia", "axon", True),
        13: (pytest.approx(1 / (1 + math.exp(-2))), "axon", "axon", False),
        14: (None, None, None, False),
    }


def test_a_branch_counts_a_node_once_by_the_box_with_most_points(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        boxes=[
            (0, "branch", 0, 0, 0, 21_000, 80, 80),
            (1, "branch", 19_000, 0, 0, 4e4, 80, 80),
        ],
        box_targets=targets((0, 1), (1, 1)),
        embedding_points=[
            point(1, 1, 0, 1.0),
            point(2, 1, 20_000, 1.0),
            point(3, 1, 22_000, -9.0),
        ],
        level2_nodes=[make_node(11, 1, 0, size=10), make_node(12, 1, 20_000, size=30)],
        classifiers=MODELS,
    )
    assert sorted(
        composition.branch_composition(spark, data_dir, SETTINGS_1D).collect()
    ) == [
        ("branch", "axon", 1, 1, 10, 0.25),
        ("branch", "glia", 1, 1, 30, 0.75),
    ]


def test_a_node_that_moves_makes_both_its_boxes_stale(spark, tmp_path):
    old = [
        make_node(1, 1, 0, version=943),
        make_node(2, 1, 8, version=943),
        make_node(3, 1, 16, version=943),
    ]
    new = [
        make_node(1, 1, 0),
        make_node(2, 1, 80_000),
        make_node(4, 1, 80_008),
        make_node(5, 7, 24),
    ]
    data_dir = write_tables(
        tmp_path,
        boxes=BOXES,
        box_targets=targets((0, 1), (1, 1)),
        level2_nodes=old + new,
    )
    assert sorted(versions.stale_boxes(spark, data_dir).collect()) == [
        (0, 0, 1, 1),
        (1, 1, 0, 1),
    ]
    requests = runs.enqueue_boxes(spark, data_dir, box_ids=[1, 9]).collect()
    assert [request.box_id for request in requests] == [1]


def test_an_inbox_folder_gives_what_the_table_of_its_files_gives(spark, tmp_path):
    def listing(root):
        return f"root_id,box_id\n{root},0\n"

    names = [
        "a.csv",
        "2024/a.csv",
        "2024/x=1/a.csv.gz",
        "_x.csv",
        ".y.csv",
        "a b%20.csv",
    ]
    files = {f"targets/{name}": listing(root) for root, name in enumerate(names)}
    files |= {
        "archive/targets/old.csv": listing(9),
        "targets/0.csv": "",
        "targets/bad.csv": None,
    }
    for name, text in files.items():
        path = tmp_path / "real" / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"\xff" if text is None else text.encode())
    rows = [(name, hours_after_start(0), text) for name, text in files.items()]
    real_dir = f"{tmp_path}/real"
    table_dir = write_tables(tmp_path / "table", inbox_files=rows)

    assert dict(Tables(spark, real_dir).inbox().drop("modified_at").collect()) == files
    for job in (ingest.load_target_files, ingest.inbox_load_report):
        assert_results_equal(
            job(spark, real_dir), run_reference_query(job.__name__, table_dir)
        )


@pytest.fixture
def averaged_roots(monkeypatch):
    """The roots scored by each run that labels nodes without storing their points."""
    found, score = [], box_job.with_posteriors

    def noting(points, *arguments):
        found.append({row.root_id for row in points.collect()})
        return score(points, *arguments)

    monkeypatch.setattr(box_job, "with_posteriors", noting)
    return found


@pytest.mark.parametrize(
    "edits, roots, heir",
    [
        ([(0, 1, 3, "merge", hours_after_start(0))], {3}, ("glia", 1, "axon")),
        ([], set(), ("axon", 0, "axon")),
    ],
)
def test_only_edited_roots_are_labelled_twice(
    spark, tmp_path, averaged_roots, edits, roots, heir
):
    data_dir = write_tables(
        tmp_path,
        boxes=BOXES,
        box_targets=targets((0, 3), (0, 8)),
        embedding_points=[
            point(1, 1, 100, -5.0),
            point(2, 3, 0, 1.0),
            point(3, 8, 30_000, -1.0),
        ],
        level2_nodes=[make_node(31, 3, 0), make_node(81, 8, 30_000)],
        classifiers=MODELS,
        root_edits=edits,
    )
    nodes = versions.reconciled_run(spark, data_dir, settings=SETTINGS_1D)
    labels = collect_by_node_id(nodes, "pred_label", "n_rehomed", "previous_label")
    assert labels == {31: heir, 81: ("glia", 0, "glia")}
    assert averaged_roots == [roots]


def test_uploads_relabel_only_their_roots_and_redefined_boxes(
    spark, tmp_path, averaged_roots
):
    spots = {1: 0, 2: 20_000, 3: 80_000, 4: 81_000}
    data_dir = write_tables(
        tmp_path,
        boxes=BOXES,
        box_targets=targets((0, 1), (0, 2), (1, 3)),
        embedding_points=[point(root, root, x, 1.0) for root, x in spots.items()],
        level2_nodes=[make_node(10 * root, root, x) for root, x in spots.items()],
        classifiers=MODELS,
        inbox_files=[
            (
                "embeddings/a.csv",
                hours_after_start(1),
                "root_id,x,y,z,0\n1,0,0,0,-9\n3,80100,0,0,-9",
            )
        ],
    )
    runs.labelled_nodes(spark, data_dir, f"{tmp_path}/out", SETTINGS_1D)
    datasets.add_rows(data_dir, "box_targets", [(99, 4, 1)])
    nodes = ingest.merge_uploaded_points(
        spark, data_dir, f"{tmp_path}/out", SETTINGS_1D
    )
    assert collect_by_node_id(nodes, "n_points", "pred_label", "n_uploaded") == {
        10: (1, "glia", 1),
        20: (1, "axon", 0),
        30: (2, "glia", 1),
        40: (1, "axon", 0),
    }
    assert nodes.count() == 4 and averaged_roots == [{1, 2, 3}, {1, 3, 4}]
