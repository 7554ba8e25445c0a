"""Test that the tagger computes exact marginals and generalises to held-out documents."""

from itertools import product

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    sort_rows,
    generate_text,
    with_clashing_columns,
)
from weatherstream.llm import corpus, queries, toxicity
from weatherstream.llm.crf import SequenceBatch, Crf

# A synthetic insult.
INSULT = "Zorgish wyxx"


def compute_marginals_reference(model, scores):
    paths = np.array(list(product((0, 1), repeat=len(scores))))
    transition_scores = [
        model.transitions[[2, *path[:-1]], path].sum() for path in paths
    ]
    weights = np.exp(paths @ scores + transition_scores)
    return weights @ paths / weights.sum()


@pytest.fixture(scope="module")
def model():
    texts = [
        f"{generate_text(n, n % 9)} {INSULT * (n % 2)} {generate_text(-n, 5)}".split()
        for n in range(400)
    ]
    examples = [(words, [word in INSULT.split() for word in words]) for words in texts]
    return toxicity.ToxicityModel(toxicity.train_tagger(examples))


@pytest.mark.parametrize("lengths", [[1], [7], [3, 0, 1, 8, 2], [5, 6]])
def test_marginals_match_brute_force_enumeration(lengths):
    rng = np.random.default_rng(0)
    positions = np.arange(sum(lengths))
    model = Crf(rng.normal(0, 2, len(positions)), rng.normal(0, 2, (3, 2)))
    actual = model.marginals(
        SequenceBatch(positions[:, None], positions, np.array(lengths))
    )
    sequences = [
        scores for scores in np.split(model.weights, np.cumsum(lengths)) if len(scores)
    ]
    assert actual == pytest.approx(
        np.concatenate([compute_marginals_reference(model, s) for s in sequences])
    )


def test_detects_toxic_spans_in_long_and_edge_case_texts(spark, model):
    toxic_rows = [
        (20, f"😀 é {INSULT.upper()}! fine"),
        (21, f"{generate_text(1, 200_000)} {INSULT}"),
    ]
    docs = with_clashing_columns(
        make_documents(spark, EDGE_CASE_DOCUMENTS + toxic_rows)
    )
    scored_rows = toxicity.score_toxicity(docs, model).collect()
    assert len(scored_rows) == docs.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == {20, 21}
    span_texts = [
        dict(toxic_rows)[row.doc_id][slice(*span)]
        for row in scored_rows
        for span in row.spans
    ]
    assert sorted(span_texts) == [INSULT.upper(), INSULT]
    clean_df = with_clashing_columns(make_documents(spark, EDGE_CASE_DOCUMENTS))
    assert sort_rows(toxicity.drop_toxic(docs, model).collect()) == sort_rows(
        clean_df.collect()
    )


def test_save_and_load_preserve_predictions(spark, model, tmp_path):
    model_path = str(tmp_path / "model")
    texts = ["", generate_text(1, 50), f"{generate_text(2, 50)} {INSULT}"]
    with pytest.raises(AnalysisException):
        toxicity.ToxicityModel.load(spark, model_path)
    model.save(spark, model_path)
    loaded_model = toxicity.ToxicityModel.load(spark, model_path)
    assert list(loaded_model.judge(texts)) == list(model.judge(texts))
    with pytest.raises(AnalysisException):
        model.save(spark, model_path)


def test_training_is_robust_to_noisy_labels_and_toxic_duplicates(spark):
    rows = [
        (100 + n, f"{generate_text(n, 40)} {INSULT * (n % 5 == 0)}") for n in range(300)
    ]
    rows += [(1000 + n, f"{generate_text(999, 40)} {INSULT}") for n in range(150)]
    labels = [(doc_id, int(INSULT in text)) for doc_id, text in rows]
    labels += [(100, 0), (101, None), (None, 1), (1, 0), (2, 0), (99_999, 1)]
    labels = with_clashing_columns(
        spark.createDataFrame(labels, "doc_id long, label int")
    )
    docs = make_documents(spark, rows + EDGE_CASE_DOCUMENTS)
    trained_model = toxicity.train(docs, labels.withColumn("toxic", col("label")))
    predictions = trained_model.judge(
        [generate_text(999, 40), "", f"{INSULT} {generate_text(5000, 40)}"]
    )
    assert [score >= 0.5 for score, _ in predictions] == [False, False, True]


def test_model_trained_on_empty_input_flags_nothing(spark):
    empty_df = make_documents(spark, [])
    model = toxicity.train(
        empty_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert all(
        score < 0.5 for score, _ in model.judge([INSULT, generate_text(1, 50_000)])
    )
    assert toxicity.score_toxicity(empty_df, model).isEmpty()


@pytest.mark.parametrize(("scale", "least_f1"), [("sf0.01", 0.75), ("sf0.1", 0.95)])
def test_held_out_f1_meets_threshold(spark, data_root, scale, least_f1):
    scored_df = queries.toxicity_scores(spark, data_root / scale).filter("held_out")
    rows = scored_df.join(
        corpus.read_table(spark, data_root / scale, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert (
        2 * true_positives / sum(row.predicted + row.toxic for row in rows) >= least_f1
    )
