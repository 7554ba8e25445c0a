"""Pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and processes the
full output of the previous stage. Every stage except the last preserves the schema of `docs`.
Empty input produces empty output at every stage.

Usage: spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weatherstream.llm import corpus, packing, toxicity
from weatherstream.llm.decontamination import drop_leaks
from weatherstream.llm.near_duplicates import drop_near_duplicates
from weatherstream.llm.pseudonyms import pseudonymised_text
from weatherstream.llm.storage import stored
from weatherstream.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity tagger on the corpus labels and drop the documents it flags.

    Each row is classified independently on its full text. Null and empty texts are kept.
    """
    labels = corpus.read_table(spark, sf_dir, "labels").filter(~corpus.is_held_out())
    model = toxicity.train(corpus.read_table(spark, sf_dir, "documents"), labels)
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose 5-word shingles are at least 80% similar.

    The smallest id in each group is kept, and rows with the same id and text are reduced to one.
    Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, corpus.read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII in the text column, preserving row count, text lengths and nulls."""
    return docs.withColumn(
        "text", pseudonymised_text(col("text"), corpus.get_pseudonym_key())
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack `docs`, returning one row per chunk with `ids`, `sequence_id` and `offset`.

    A null or empty text encodes to just the end token. Use `packing.assemble_sequences` to
    concatenate the chunks of each sequence.
    """
    chunks = packing.chunk_documents(
        docs, corpus.training_encoder(), corpus.SEQUENCE_TOKENS
    )
    return packing.pack(chunks, corpus.SEQUENCE_TOKENS).placements


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materialising each stage's output as Parquet."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline on a corpus, and write one row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder")
    args = parser.parse_args(arguments)
    placements = run(build_session("corpus pipeline"), args.corpus)
    packing.assemble_sequences(placements).write.parquet(
        args.output, compression="zstd"
    )


if __name__ == "__main__":
    main()
