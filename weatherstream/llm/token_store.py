"""Store a tokenized corpus in compressed files with random access by document.

A store is a folder of token files (see `token_file`) ordered by `doc_id`, plus a manifest with
one row per file. The manifest is written last and lists the committed files.
"""

from collections.abc import Iterable
from functools import partial
from itertools import chain

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from weatherstream.llm.batches import Rows, map_rows, select_texts
from weatherstream.llm.storage import new_file, open_seekable, task_count, write_table
from weatherstream.llm.token_file import TokenFileReader, TokenFileWriter
from weatherstream.llm.tokens import EncodedDocuments, Encoder, map_encoded
from weatherstream.sources.files import exists, qualify_path

_MANIFEST_SCHEMA = (
    "task int, number int, file string, first_doc_id long, last_doc_id long, "
    "n_documents long, n_tokens long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_store(
    docs: DataFrame, encoder: Encoder, folder: str, tokens_per_file: int = 2**27
) -> DataFrame:
    """Tokenize `docs` into a new store in `folder` and return its manifest.

    Null or empty text is stored as just the end-of-document token, and long texts are never
    split. Rows with a duplicate `doc_id` are all stored, sorted by text. Rows with a null
    `doc_id` are dropped because they cannot be looked up. Other columns are ignored. Empty input
    produces a store with no token files.
    """
    folder = qualify_path(docs.sparkSession, folder)
    if exists(docs.sparkSession, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds a token store already")
    sorted_docs = (
        select_texts(docs)
        .filter(col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    id_bytes = 2 if encoder.largest_id() < 2**16 else 4
    write_partition = partial(_write_files, folder, id_bytes, tokens_per_file)
    file_stats = map_encoded(sorted_docs, encoder, write_partition, _MANIFEST_SCHEMA)
    # The unpartitioned window is cheap because there is only one row per file.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("task", "number"))
    manifest = file_stats.withColumn("start", cumulative_tokens - col("n_tokens")).drop(
        "task", "number"
    )
    return write_table(manifest, f"{folder}/manifest")


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read a token store, optionally filtered to `doc_ids`, decompressing only matching frames.

    Columns: `doc_id`, `start` (token offset within the store), `n_tokens`, and `ids` as
    little-endian unsigned 32-bit integers. A corrupt frame fails the job.
    """
    folder = qualify_path(spark, folder)
    requested_ids = None if doc_ids is None else np.fromiter(doc_ids, np.int64)
    manifest = spark.read.parquet(f"{folder}/manifest").repartition(task_count(spark))
    manifest = manifest.select("file", "first_doc_id", "last_doc_id", "start")
    return map_rows(
        manifest, partial(_read_files, folder, requested_ids), _DOCUMENTS_SCHEMA
    )


def _write_files(
    folder: str, id_bytes: int, tokens_per_file: int, documents: EncodedDocuments
) -> Rows:
    partition_id = TaskContext.get().partitionId()
    for file_index, first_doc in enumerate(documents):
        file_name = f"tokens-{partition_id:06d}-{file_index:04d}.zst"
        with new_file(f"{folder}/{file_name}") as stream:
            writer = TokenFileWriter(stream, id_bytes)
            for doc_id, token_ids in chain([first_doc], documents):
                writer.add(doc_id, token_ids)
                if writer.n_tokens >= tokens_per_file:
                    break
            writer.finish()
        doc_ids = writer.doc_ids
        yield partition_id, file_index, file_name, doc_ids[0], doc_ids[-1], len(
            doc_ids
        ), writer.n_tokens


def _read_files(folder: str, wanted: np.ndarray | None, files: Rows) -> Rows:
    for file_name, first_doc_id, last_doc_id, base_offset in files:
        if wanted is not None and not np.any(
            (first_doc_id <= wanted) & (wanted <= last_doc_id)
        ):
            continue
        with open_seekable(f"{folder}/{file_name}") as file:
            reader = TokenFileReader(file)
            frame_indices = np.arange(len(reader.doc_ids))
            for i in (
                frame_indices
                if wanted is None
                else frame_indices[np.isin(reader.doc_ids, wanted)]
            ):
                token_ids = reader.read(i).astype("<u4")
                yield reader.doc_ids[i], base_offset + reader.starts[i], len(
                    token_ids
                ), token_ids.tobytes()
