import pytest

import corpus_pipeline
from perivox.scratch import materialise
from perivox.sources.small_tables import create_local_df
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    replace_words,
    prose,
    spoilt,
    token_ids,
    with_conflicting_columns,
)

# Synthetic benchmark item and boilerplate footer.
ITEM = prose(7000, 30)
FOOTER = "\nSubscribe to our letter"
CLEAN_TEXTS = {i: prose(i, 100) for i in range(100, 160)}
ROWS = [
    *[(i, text + FOOTER * (i % 2)) for i, text in CLEAN_TEXTS.items()],
    *[(i, spoilt(i, 100)) for i in range(200, 230)],
    (230, "too short"),
    # Meets the near-duplicate threshold only after the original's footer is removed.
    (300, replace_words(CLEAN_TEXTS[101], [20, 60])),
    (301, CLEAN_TEXTS[102]),
    (400, f"{prose(400, 50)} {ITEM} {prose(401, 50)}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(i, int(i < 200)) for i in range(130, 220)]
    tables = {
        "documents": documents(spark, [(*row, "north", "site") for row in ROWS]),
        "labels": create_local_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_local_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_packs_only_clean_text(spark, folder):
    pieces = collect_by_doc_id(corpus_pipeline.run(spark, folder))
    token_counts = {doc_id: piece.doc_tokens for doc_id, piece in pieces.items()}
    assert token_counts == {
        doc_id: len(token_ids(text, 2)) for doc_id, text in CLEAN_TEXTS.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    result = materialise(stage(spark, docs, folder))
    dropped_ids = {1, 2, 3, 4, 5, 6, 8} if name == "quality_rules" else set()
    assert (
        collect_by_doc_id(result).keys()
        == {doc_id for doc_id, _ in EDGE_CASE_ROWS} - dropped_ids
    )
    if name != "packing":
        assert result.dtypes == docs.dtypes
        assert result.filter("NOT n_chars <=> length(text)").isEmpty()
    assert stage(spark, docs.limit(0), folder).isEmpty()
