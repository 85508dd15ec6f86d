"""Test that merging uploads and versions into stored tables is idempotent and order-independent."""

from perivox.plans import ingest, versions
from perivox.sources.keyed_table import KeyedTable
from perivox.sources.request_queue import RequestQueue
from tests import datasets
from tests.compare import assert_results_equal, run_reference_query


def test_late_arriving_upload_does_not_overwrite_newer_data(
    spark, awkward_dir, tmp_path
):
    tables = datasets.make_edge_case_tables()
    for index, name in enumerate(["box_params/b.csv", "box_params/a.csv.gz"]):
        files = [file for file in tables["inbox_files"] if file[0] == name]
        data_dir = datasets.write_tables(
            tmp_path / f"{index}", **tables | {"inbox_files": files}
        )
        merged = ingest.upsert_boxes(spark, data_dir, f"{tmp_path}/out")
    assert_results_equal(merged, run_reference_query("upsert_boxes", awkward_dir))


def test_merge_targets_is_idempotent(spark, awkward_dir, tmp_path):
    ingest.merge_targets(spark, awkward_dir, str(tmp_path))
    rerun_result = ingest.merge_targets(spark, awkward_dir, str(tmp_path))
    assert_results_equal(
        rerun_result, run_reference_query("merge_targets", awkward_dir)
    )


def test_lines_are_accepted_only_if_strictly_well_formed(spark, awkward_dir):
    boxes = (
        ingest.load_box_files(spark, awkward_dir)
        .filter("file_path LIKE '%a.csv.gz'")
        .collect()
    )
    assert {
        box.line_no: (box.box_id, box.box_name and box.box_name[:20]) for box in boxes
    } == {
        2: (3, 'a "quoted", name'),
        3: (4, "twin"),
        4: (40, " NA "),
        5: (41, None),
        7: (-7, None),
        8: (2, "moved away"),
        20: (43, "lone\rreturn\u2028"),
        21: (44, 'a long name, "again"'),
    }


def test_loads_uploads_from_files_on_disk(spark, awkward_dir, tmp_path):
    for name, _, text in datasets.make_edge_case_tables()["inbox_files"]:
        path = tmp_path / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"\xff\xfe" if text is None else text.encode())
    loaded = ingest.load_box_files(spark, str(tmp_path))
    assert_results_equal(loaded, run_reference_query("load_box_files", awkward_dir))


def test_version_merge_produces_new_version_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        versions.node_version_merge(spark, awkward_dir, str(tmp_path))
        stored = KeyedTable(spark, str(tmp_path), ["level2_id"]).read()
        assert_results_equal(stored, run_reference_query("current_nodes", awkward_dir))


def test_stale_boxes_are_queued(spark, awkward_dir, tmp_path):
    stale = versions.stale_boxes(spark, awkward_dir, str(tmp_path))
    assert_results_equal(
        RequestQueue(spark, str(tmp_path)).read().select("box_id"),
        stale.select("box_id"),
    )
