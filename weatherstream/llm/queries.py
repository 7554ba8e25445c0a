"""Queries that run each operator on a full table in a corpus directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from weatherstream.llm import corpus, packing, toxicity, vector_search
from weatherstream.llm.corpus import read_table
from weatherstream.llm.decontamination import find_leaks
from weatherstream.llm.minhash import MinHash
from weatherstream.llm.near_duplicates import near_duplicate_groups
from weatherstream.llm.ngram_scores import score_corpus
from weatherstream.llm.pseudonyms import pseudonymise
from weatherstream.llm.token_store import read_token_store, write_token_store
from weatherstream.scratch import scratch_folder


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    store_dir = scratch_folder(spark, "token-store")
    write_token_store(
        read_table(spark, sf_dir, "documents"), corpus.storage_encoder(), store_dir
    )
    documents = read_token_store(spark, store_dir)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def backoff_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's fluency using trigram counts from all other documents."""
    return score_corpus(read_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, sf_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % 20 == 0)
    return vector_search.search(vector_search.build_index(vectors), query_vectors, k=20)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and flag which ones to keep."""
    return near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), MinHash(shingle_words=4)
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train without the held-out labels, then return each document's toxicity score and spans."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").filter(~corpus.is_held_out())
    return toxicity.score_toxicity(docs, toxicity.train(docs, labels)).select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudonymised text with the kinds and count of replaced PII values."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    pseudonymised = pseudonymise(docs, corpus.get_pseudonym_key())
    return pseudonymised.withColumn("n_replaced", size("pii_kinds").cast("long"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = packing.chunk_documents(
        docs, corpus.training_encoder(), corpus.SEQUENCE_TOKENS
    )
    pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack(pieces, corpus.SEQUENCE_TOKENS).placements
