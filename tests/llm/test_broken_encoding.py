"""Test that invalid UTF-8, which Spark allows in strings, is treated as replacement characters."""

import pytest
from pyspark.sql.functions import col

from tests.llm.texts import make_documents, sort_rows, generate_text
from weatherstream.llm import chat, corpus, packing, toxicity
from weatherstream.llm.decontamination import drop_leaks, find_leaks
from weatherstream.llm.near_duplicates import near_duplicate_groups
from weatherstream.llm.ngram_scores import score_corpus
from weatherstream.llm.token_store import read_token_store, write_token_store
from weatherstream.scratch import scratch_folder

# Synthetic texts with intentionally invalid UTF-8.
INVALID_UTF8_ROWS = [
    (1, b"caf\xe9 " + generate_text(1, 60).encode()),
    (2, generate_text(1, 60).encode() + b" cut \xf0\x9f\x98"),
    (3, b"\xff"),
]


def invalid_utf8_documents(spark):
    df = spark.createDataFrame(INVALID_UTF8_ROWS, "doc_id long, text binary")
    return df.withColumn("text", col("text").cast("string"))


def untrained_model():
    return toxicity.ToxicityModel(toxicity.train_tagger([]))


def stored_ids(docs):
    store_dir = scratch_folder(docs.sparkSession, "token-store")
    write_token_store(docs, corpus.storage_encoder(), store_dir)
    return read_token_store(docs.sparkSession, store_dir)


def pieces(docs):
    return packing.chunk_documents(docs, corpus.training_encoder(), 64)


def leaks(docs):
    return find_leaks(
        docs, make_documents(docs.sparkSession, [(1, generate_text(1, 30))], "item_id")
    )


def toxicity_scores(docs):
    return toxicity.score_toxicity(docs, untrained_model())


def chats(docs):
    id_exprs = [
        f"doc_id AS {name}" for name in ("conv_id", "turn", "message_id", "seq")
    ]
    kind_expr = "explode(array('message', text)) AS kind"
    return chat.format_conversations(
        docs.selectExpr(*id_exprs, kind_expr, "text AS role", "text")
    )


@pytest.mark.parametrize(
    "apply",
    [
        stored_ids,
        pieces,
        leaks,
        toxicity_scores,
        chats,
        score_corpus,
        near_duplicate_groups,
    ],
)
def test_invalid_utf8_is_treated_as_replacement_characters(spark, apply):
    repaired_df = make_documents(
        spark, [(n, text.decode(errors="replace")) for n, text in INVALID_UTF8_ROWS]
    )
    assert sort_rows(apply(invalid_utf8_documents(spark)).collect()) == sort_rows(
        apply(repaired_df).collect()
    )


def test_drop_toxic_preserves_bytes_of_non_toxic_texts(spark):
    filtered_df = toxicity.drop_toxic(invalid_utf8_documents(spark), untrained_model())
    assert (
        sort_rows(filtered_df.select("doc_id", col("text").cast("binary")).collect())
        == INVALID_UTF8_ROWS
    )


def test_drop_leaks_removes_contaminated_texts_with_invalid_utf8(spark):
    filtered_df = drop_leaks(
        invalid_utf8_documents(spark),
        make_documents(spark, [(1, generate_text(1, 30))], "item_id"),
    )
    assert (
        sort_rows(filtered_df.select("doc_id", col("text").cast("binary")).collect())
        == INVALID_UTF8_ROWS[2:]
    )
