"""Test Stupid Backoff scores against an in-memory reference implementation."""

import math
from collections import Counter

import pytest

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    sort_rows,
    generate_text,
    with_clashing_columns,
)
from weatherstream.llm import corpus, ngram_scores, queries, storage

FLUENT_DOCS = [(100 + n, generate_text(n, 60, vocabulary=12)) for n in range(30)]


def split_words(text):
    return tuple((text or "").encode().lower().split())


def count_ngrams_reference(rows, order):
    counts = Counter()
    for words in (split_words(text) for _, text in rows):
        counts[()] += len(words)
        for size in range(1, order + 1):
            counts.update(
                words[start : start + size] for start in range(len(words) - size + 1)
            )
    return counts


def score_document_reference(row, counts, order, leave_out_own):
    excluded_counts = count_ngrams_reference([row] if leave_out_own else [], order)
    words = split_words(row[1])
    backoffs = 0
    oov_count = 0
    log_score = 0.0

    def get_count(ngram):
        return counts[ngram] - excluded_counts[ngram]

    for end in range(1, len(words) + 1):
        ngram = words[max(0, end - order) : end]
        while len(ngram) > 1 and not get_count(ngram):
            ngram, backoffs = ngram[1:], backoffs + 1
        oov_count += not get_count(ngram)
        log_score += math.log10(
            max(get_count(ngram), 1) / (get_count(ngram[:-1]) + (len(ngram) == 1))
        )
    log_score += backoffs * math.log10(0.4)
    perplexity = 10 ** (-log_score / len(words)) if words else None
    return row[0], len(words), backoffs, oov_count, log_score, perplexity


def assert_scores(actual_df, rows, counts, order, leave_out_own):
    expected = sort_rows(
        score_document_reference(row, counts, order, leave_out_own) for row in rows
    )
    assert sort_rows(actual_df.collect()) == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected
    ]


@pytest.mark.parametrize("order", [1, 4])
def test_score_corpus_uses_leave_one_out_counts(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_scores, "WORDS_PER_BLOCK", 200)
    rows = [*EDGE_CASE_DOCUMENTS, *FLUENT_DOCS, *[(200, "the same again " * 20)] * 15]
    actual_df = ngram_scores.score_corpus(
        with_clashing_columns(make_documents(spark, rows)), order
    )
    assert_scores(
        actual_df, rows, count_ngrams_reference(rows, order), order, leave_out_own=True
    )


def test_score_corpus_shuffles_ngrams_once_per_order(spark, monkeypatch, capsys):
    def explain_and_store(df, purpose):
        df.explain()
        return storage.stored(df, purpose)

    monkeypatch.setattr(ngram_scores, "stored", explain_and_store)
    ngram_scores.score_corpus(make_documents(spark, FLUENT_DOCS), order=3).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(shard") == 3


@pytest.mark.parametrize("text", ["a b c a b", "a", " "])
def test_rows_with_null_or_duplicate_ids_are_scored_separately(spark, text):
    rows = [(None, text), (None, None), (1, text), (1, text), (1, ""), (2, None)]
    actual_df = ngram_scores.score_corpus(make_documents(spark, rows))
    assert_scores(
        actual_df, rows, count_ngrams_reference(rows, 3), 3, leave_out_own=True
    )


@pytest.mark.parametrize("training", [FLUENT_DOCS, []])
def test_model_scores_unseen_documents(spark, training):
    model = ngram_scores.count_ngrams(make_documents(spark, training))
    rows = [(1, generate_text(77, 50, vocabulary=14)), (2, "never seen"), (3, None)]
    actual_df = ngram_scores.score_documents(make_documents(spark, rows), model)
    assert_scores(
        actual_df, rows, count_ngrams_reference(training, 3), 3, leave_out_own=False
    )


def test_empty_input_returns_no_scores(spark):
    assert ngram_scores.score_corpus(make_documents(spark, [])).isEmpty()


def test_full_corpus_scores_match_reference(spark, data_root):
    sf_dir = data_root / "sf0.001"
    rows = (
        corpus.read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    actual_df = queries.backoff_scores(spark, sf_dir)
    assert_scores(
        actual_df, rows, count_ngrams_reference(rows, 3), 3, leave_out_own=True
    )
