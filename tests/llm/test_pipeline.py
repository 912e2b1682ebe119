"""End-to-end tests for the corpus pipeline. The toxic word and email address are fictitious."""

import pytest

import corpus_pipeline
from solerow.errors import DestinationError
from solerow.llm.catalog import SCHEMAS, read_table
from solerow.sources.workspace import materialize
from tests.comparison import to_multiset, values
from tests.llm.corpora import (
    conflicting_columns_preserved,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
    with_conflicting_columns,
)

CLEAN_DOCS = {i: generate_text(i, 60) for i in range(60)} | {
    60: None,
    61: "",
    62: generate_text("long", 9_000),
}
TOXIC_DOCS = {i: f"{generate_text(i, 30)}. You grumblex." for i in range(100, 130)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: f"{CLEAN_DOCS[2]} more"}
CONTAMINATED_DOCS = {300: f"{generate_text(300, 30)} {generate_text('item', 12)}"}
PII_DOCS = {400: "write to someone@mail.example today"}


@pytest.fixture
def write_folder(table, tmp_path):
    def write(**tables):
        for name in ("documents", "labels", "benchmark"):
            table(tables.get(name, []), SCHEMAS[name]).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write


def test_each_stage_applies_only_its_expected_changes(spark, write_folder):
    texts = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | PII_DOCS
        | {None: "no id"}
    )
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    data_dir = write_folder(
        documents=[*rows, rows[3]],
        labels=[
            (doc_id, None, int(doc_id in TOXIC_DOCS))
            for doc_id in CLEAN_DOCS | TOXIC_DOCS
        ],
        benchmark=[(1, generate_text("item", 30))],
    )
    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages,
        [TOXIC_DOCS, [3, *DUPLICATE_DOCS], CONTAMINATED_DOCS, []],
        strict=True,
    ):
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes and conflicting_columns_preserved(docs)
        assert to_multiset(input_docs.select("doc_id")) == to_multiset(
            docs.select("doc_id")
        ) + to_multiset(zip(dropped_ids))

    redacted_text = "write to <EMAIL> today"
    assert docs.filter("doc_id = 400").first().n_chars == len(redacted_text)
    token_ids_by_doc = {}
    for piece in pack(spark, docs, data_dir).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            unpack_token_ids(piece.ids)
        )
    expected_docs = CLEAN_DOCS | {400: redacted_text, None: "no id"}
    assert token_ids_by_doc == {
        doc_id: reference_token_ids(text, "word_bpe_49k.json")
        for doc_id, text in expected_docs.items()
    }


def test_empty_tables_produce_empty_output(spark, write_folder):
    assert corpus_pipeline.run(spark, write_folder()).collect() == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, write_folder, tmp_path, monkeypatch
):
    data_dir = write_folder(documents=[(i, "text", None, None, 4) for i in range(4)])
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            if calls == [0, 1]:
                raise InterruptedError
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(0), make_drop_stage(1)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, tmp_path / "run")
    for _ in range(2):
        assert values(
            corpus_pipeline.run(spark, data_dir, tmp_path / "run"), "doc_id"
        ) == [2, 3]
    assert calls == [0, 1, 1]

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_drop_stage(1)])
    with pytest.raises(DestinationError):
        corpus_pipeline.run(spark, data_dir, tmp_path / "run")


@pytest.mark.parametrize(
    ("name", "row"),
    [
        ("documents", (1, "a", None, None, 1)),
        ("labels", (1, 0, 0)),
        ("benchmark", (1, "a")),
    ],
)
def test_rerun_in_same_directory_rejects_changed_input(
    spark, table, write_folder, tmp_path, monkeypatch, name, row
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    data_dir = write_folder(**{name: [row]})
    corpus_pipeline.run(spark, data_dir, tmp_path / "run")
    table([row], SCHEMAS[name]).write.parquet(
        f"{data_dir}/{name}.parquet", mode="append"
    )
    with pytest.raises(DestinationError):
        corpus_pipeline.run(spark, data_dir, tmp_path / "run")
