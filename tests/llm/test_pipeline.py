"""Check that each pipeline stage removes only the test data injected for that stage."""

import pytest

import corpus_pipeline
from tests.llm.support import apply_random_edits, generate_text
from wayfold.llm.corpus import SCHEMAS

# Synthetic placeholder for toxic language.
TOXIC_PHRASE = "grelk snorf blagh"
ITEM = generate_text(1000, 12)
PASSAGE = generate_text(1001, 60)
INJECTED_TEXTS = {
    **{
        100
        + n: f"{generate_text(100 + n, 40)} {TOXIC_PHRASE} {generate_text(150 + n, 40)}"
        for n in range(30)
    },
    200: generate_text(0, 80),
    201: apply_random_edits(generate_text(1, 80), 1, 1),
    300: f"{generate_text(300, 50)}\n{PASSAGE}",
    301: f"{PASSAGE} {generate_text(301, 50)}",
    302: PASSAGE,
    400: f"{generate_text(400, 50)} {ITEM}",
    500: None,
    501: "",
    502: generate_text(502, 50_000),
}
TEXTS = {n: generate_text(n, 80) for n in range(100)} | INJECTED_TEXTS


def write_corpus(spark, data_dir, texts):
    documents = [
        (n, text, None, f"s{n % 3}", len(text or "")) for n, text in texts.items()
    ]
    labels = [(n, 1, int(100 <= n < 200)) for n in texts if n % 5]
    for name, rows in {
        "documents": documents,
        "labels": labels,
        "benchmark": [(1, ITEM)],
    }.items():
        df = spark.createDataFrame(rows, SCHEMAS[name]).coalesce(2)
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def after_stage(spark, tmp_path_factory):
    """Return each stage's output rows for a corpus with a duplicate row and column collisions."""
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), TEXTS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    null_id_df = docs.filter("doc_id = 8").replace(8, None, "doc_id")
    docs = docs.union(docs.filter("doc_id = 7")).union(null_id_df)
    colliding_cols = [
        "score",
        "predicted",
        "kept",
        "spans",
        "n_words",
        "others",
        "size",
        "copies",
    ]
    docs = docs.selectExpr("*", *(f"'own' AS {name}" for name in colliding_cols))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_dtypes = docs.dtypes
        docs = spark.read.parquet(f"{data_dir}/{name}")
        results[name] = docs.collect()
        assert docs.drop("copy_no").dtypes == input_dtypes
        assert {row[column] for row in results[name] for column in colliding_cols} == {
            "own"
        }
    return results


def test_each_filter_drops_only_its_injected_documents(after_stage):
    remaining_ids = {*TEXTS, None}
    for name, dropped_ids in zip(
        after_stage, [range(100, 130), [200, 201], [302], [400]]
    ):
        remaining_ids -= set(dropped_ids)
        assert {row.doc_id for row in after_stage[name]} == remaining_ids
    assert len(after_stage["decontamination"]) == len(remaining_ids)


def test_substring_dedup_removes_only_the_duplicated_passage(after_stage):
    rows = [row for row in after_stage["substring_dedup"] if row.doc_id is not None]
    changed = {row.doc_id: row.text for row in rows if row.text != TEXTS[row.doc_id]}
    assert changed == {300: f"{generate_text(300, 50)}\n", 301: generate_text(301, 50)}
    assert all(row.n_chars == len(row.text or "") for row in rows)


def test_mixing_emits_at_most_two_copies_of_each_remaining_document(after_stage):
    copies = [(row.doc_id, row.copy_no) for row in after_stage["mixing"]]
    nonempty_ids = {
        row.doc_id for row in after_stage["decontamination"] if row.text
    } - {None}
    assert len(set(copies)) == len(copies) > len(nonempty_ids)
    assert {n for n, _ in copies} <= nonempty_ids and {
        copy_no for _, copy_no in copies
    } == {1, 2}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}))
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy_no",
    ]
    assert mixed_df.isEmpty()
