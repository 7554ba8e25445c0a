"""Test that each pipeline stage takes effect and passes through edge-case rows and columns."""

import pytest

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    replace_words,
    sort_rows,
    generate_text,
    with_clashing_columns,
)
from weatherstream.llm.storage import stored

# The insult and the card number are synthetic.
INSULT, CARD = "zorgish wyxx", "4111111111111111"
BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_DOCS = [(100 + n, generate_text(1000 + n, 40)) for n in range(120)]
TOXIC_DOCS = [(300 + n, f"{generate_text(2000 + n, 40)} {INSULT}") for n in range(30)]
ORIGINAL = (400, generate_text(501, 200))
NEAR_COPY = (401, replace_words(generate_text(501, 200), [100]))
LEAK = (402, f"{generate_text(502, 50)} {BENCHMARK_ITEM}")
PRIVATE = (403, f"pay with {CARD}")


def write_corpus(spark, corpus_dir, rows):
    docs = with_clashing_columns(make_documents(spark, rows))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = docs.selectExpr("doc_id", f"int(contains(text, '{INSULT}')) AS toxic")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    make_documents(spark, [(1, BENCHMARK_ITEM)], "item_id").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Run the pipeline and return the input documents followed by each stage's output."""
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *CLEAN_DOCS,
        CLEAN_DOCS[0],
        *TOXIC_DOCS,
        ORIGINAL,
        NEAR_COPY,
        LEAK,
        PRIVATE,
    ]
    results = [write_corpus(spark, corpus_dir, rows)]
    for name, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], corpus_dir), name))
    return results


def test_all_stages_except_last_preserve_schema(tables):
    assert all(df.dtypes == tables[0].dtypes for df in tables[:-1])


@pytest.mark.parametrize(
    ("stage", "gone"),
    [
        (0, TOXIC_DOCS),
        (1, [NEAR_COPY, CLEAN_DOCS[0], *EDGE_CASE_DOCUMENTS[6:8]]),
        (2, [LEAK]),
        (3, [PRIVATE]),
    ],
)
def test_each_stage_removes_or_modifies_only_targeted_rows(tables, stage, gone):
    input_df, output_df = (
        df.select("doc_id", "text") for df in tables[stage : stage + 2]
    )
    assert sort_rows(input_df.exceptAll(output_df).collect()) == sort_rows(gone)
    assert [row.doc_id for row in output_df.exceptAll(input_df).collect()] == [403] * (
        stage == 3
    )


def test_all_remaining_documents_are_packed(tables):
    packed_df = tables[-1].filter("piece = 0").select("doc_id")
    assert sort_rows(packed_df.collect()) == sort_rows(
        tables[-2].select("doc_id").collect()
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    assert spark.read.parquet(str(tmp_path / "sequences")).isEmpty()
