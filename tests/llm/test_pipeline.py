"""Check that each corpus pipeline stage processes the previous stage's output. All texts and addresses are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from keepline.llm.queries import BYTE_VOCABULARY, get_tokenizer_path
from tests.llm.made_up import (
    TextGenerator,
    make_documents_df,
    make_documents_table,
    write_tables,
)
from tests.support.compare import collect_rows
from tests.support.early import early_fixture

STAGES = dict(corpus_pipeline.STAGES)
TEXT_GENERATOR = TextGenerator(23)
PASSAGE = TEXT_GENERATOR.prose(70)
TWIN = TEXT_GENERATOR.words(200)
CLEAN_TEXTS = {
    n: TEXT_GENERATOR.prose(20_000 if n == 0 else 80, "south" if n % 2 else "north")
    for n in range(60)
}
DIRTY_TEXTS = {
    100: None,
    101: "",
    102: "12345 !!!",
    110: " ".join(TWIN),
    111: " ".join(TWIN),
    112: TEXT_GENERATOR.edited(TWIN, 1),
    120: f"{TEXT_GENERATOR.prose(80)}\n{PASSAGE}",
    121: f"{PASSAGE}\n{TEXT_GENERATOR.prose(80)}",
    122: PASSAGE,
    130: f"{TEXT_GENERATOR.prose(30)} ana@mail.example {TEXT_GENERATOR.prose(30)}",
}
NULL_ID_TEXT = TEXT_GENERATOR.prose(30)
CONFLICTING_COLUMNS = (
    "remainder",
    "new_text",
    "row",
    "digest",
    "component_id",
    "length",
    "odd.name",
)


@early_fixture
def outputs(spark, tmp_path_factory):
    """Run the pipeline once and return each stage's input rows, followed by the final output rows."""
    rows = [
        *CLEAN_TEXTS.items(),
        *DIRTY_TEXTS.items(),
        (2, CLEAN_TEXTS[2]),
        (None, NULL_ID_TEXT),
    ]
    languages = [
        ("south" if doc_id % 2 else "north") if doc_id in CLEAN_TEXTS else None
        for doc_id, _ in rows
    ]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, ["mine"] * len(rows))
    table = make_documents_table(
        rows,
        lang=languages,
        n_chars=[len(text or "") for _, text in rows],
        **extra_columns,
    )
    input_dir = write_tables(tmp_path_factory.mktemp("corpus"), documents=table)
    stage_inputs = []

    def capture_input(stage):
        return lambda session, docs_df, data_dir: stage_inputs.append(
            collect_rows(docs_df)
        ) or stage(session, docs_df, data_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in STAGES.items()],
        )
        packed_df = corpus_pipeline.run(spark.newSession(), input_dir)
    return [*stage_inputs, collect_rows(packed_df)]


def get_stage_changes(outputs, stage_index):
    before, after = (
        {row["doc_id"]: row["text"] for row in rows}
        for rows in outputs[stage_index : stage_index + 2]
    )
    return {
        doc_id: after.get(doc_id, "gone")
        for doc_id, text in before.items()
        if after.get(doc_id, "gone") != text
    }


def test_drops_texts_without_detected_language(outputs):
    assert get_stage_changes(outputs, 0) == dict.fromkeys([100, 101, 102], "gone")


def test_keeps_one_row_per_duplicate_group(outputs):
    assert get_stage_changes(outputs, 1) == dict.fromkeys([111, 112], "gone")
    assert len(outputs[2]) == len({row["doc_id"] for row in outputs[2]})


def test_keeps_duplicate_passage_only_in_first_document(outputs):
    assert get_stage_changes(outputs, 2) == {
        121: DIRTY_TEXTS[121].partition("\n")[2],
        122: "gone",
    }


def test_redacts_pii(outputs):
    assert get_stage_changes(outputs, 3) == {
        130: DIRTY_TEXTS[130].replace("ana@mail.example", "<EMAIL>")
    }


def test_preserves_extra_columns_and_updates_n_chars(outputs):
    for rows in outputs[1:-1]:
        assert list(rows[0]) == list(outputs[0][0])
        assert all(
            row["n_chars"] == len(row["text"])
            and {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}
            for row in rows
        )


def test_packed_ids_decode_to_cleaned_texts(outputs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_VOCABULARY))
    ids_by_doc = {}
    for chunk in sorted(outputs[-1], key=lambda row: row["start"]):
        ids_by_doc.setdefault(chunk["doc_id"], []).extend(
            np.frombuffer(chunk["ids"], "<u4").tolist()
        )
    decoded = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}
    assert decoded == {row["doc_id"]: row["text"] for row in outputs[-2]}


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_empty_input(spark, tmp_path, stage):
    docs_df = make_documents_df(spark, {}).selectExpr("*", "string(NULL) AS lang")
    assert STAGES[stage](spark, docs_df, str(tmp_path)).collect() == []
