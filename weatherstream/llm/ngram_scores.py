"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007).

The model is one count table per order, partitioned by n-gram hash, and is never loaded onto a
single machine. Documents are exploded into n-grams, the n-grams are joined to the count tables
shard by shard, and the word scores are summed per document.

Documents are batched into blocks of about a million words. Each block deduplicates its n-grams
and emits one array per shard. This limits skew, since even the most common n-gram is sent to its
shard only once per block, and it shuffles eight bytes per n-gram instead of a full row. N-grams
are identified by 64-bit keys.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, try_divide

from weatherstream.llm.batches import (
    Batches,
    Rows,
    batch_by_size,
    map_batches,
    map_rows,
    select_texts,
)
from weatherstream.llm.storage import stored, task_count
from weatherstream.llm.words import hash_shingles, split_words, hash_words

WORDS_PER_BLOCK = 1_000_000
WORDS_PER_SHARD = 1_000_000

_BLOCKS_SCHEMA = (
    "doc_ids array<long>, lengths array<int>, vocabulary binary, codes binary"
)
_EXPLODED_SCHEMA = "block long, shard long, ngrams array<long>"
_COUNTS_SCHEMA = "shard long, ngram long, count long"
_JOINED_SCHEMA = "block long, shard long, counts array<long>"
_SUMS_SCHEMA = (
    "doc_id long, n_words long, n_backoffs long, n_unknown long, log10_score double"
)


@dataclass(frozen=True)
class NgramModel:
    """Sharded n-gram counts. `tables[n - 1]` holds `shard`, `ngram` and `count` for order n."""

    tables: list[DataFrame]
    shards: int
    n_words: int


def count_ngrams(docs: DataFrame, order: int = 3) -> NgramModel:
    """Count all n-grams of up to `order` words in `docs`. N-grams never span documents."""

    def count_shard(exploded: pa.Table) -> pa.Table:
        return _sum_shard(exploded, min_count=1)

    return NgramModel(
        *_count_block_ngrams(_build_blocks(docs), order, count_shard, _COUNTS_SCHEMA)
    )


def score_documents(
    docs: DataFrame, model: NgramModel, backoff: float = 0.4
) -> DataFrame:
    """Score each word in `docs` using the longest known n-gram that ends at that word.

    The score is the n-gram count divided by its context count, multiplied by `backoff` for each
    dropped context word. With no context, the score is max(count, 1) / (total words + 1).

    Returns `doc_id`, `n_words`, `n_backoffs`, `n_unknown`, the summed `log10_score` and
    `perplexity` for each row. Null or empty text has no words, a score of 0 and null perplexity.
    Text is never truncated. Each row is a separate document, even if its `doc_id` is null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    blocks = _build_blocks(docs)
    return _score_blocks(
        blocks,
        _look_up_counts(blocks, model),
        model.n_words,
        backoff,
        leave_out_own=False,
    )


def score_corpus(docs: DataFrame, order: int = 3, backoff: float = 0.4) -> DataFrame:
    """Score `docs` as in `score_documents`, using leave-one-out counts from the same corpus.

    Each document's own counts are subtracted; otherwise all of its n-grams would be known. An
    n-gram that occurs once in the corpus then always counts as 0, so it is pruned from the tables.

    The n-grams being looked up are the same ones being counted, so each shard is aggregated and
    joined in a single task and the n-grams are shuffled only once.
    """

    def count_and_join(exploded: pa.Table) -> pa.Table:
        return _join_shard(exploded, _sum_shard(exploded, min_count=2))

    blocks = _build_blocks(docs)
    joined, _, n_words = _count_block_ngrams(
        blocks, order, count_and_join, _JOINED_SCHEMA
    )
    return _score_blocks(blocks, joined, n_words, backoff, leave_out_own=True)


def _build_blocks(docs: DataFrame) -> DataFrame:
    blocks = map_rows(
        select_texts(docs), partial(_encode_blocks, WORDS_PER_BLOCK), _BLOCKS_SCHEMA
    )
    return stored(
        blocks.withColumn("block", monotonically_increasing_id()), "word-blocks"
    )


def _count_block_ngrams(
    blocks: DataFrame,
    order: int,
    count_shard: Callable[[pa.Table], pa.Table],
    schema: str,
) -> tuple[list[DataFrame], int, int]:
    """Return one table of `count_shard` results per order, the shard count and the word count."""
    if order < 1:
        raise ValueError("order must be at least 1")
    n_words = (
        blocks.select(F.explode("lengths").alias("n")).agg(F.sum("n")).first()[0] or 0
    )
    shards = max(task_count(blocks.sparkSession), math.ceil(n_words / WORDS_PER_SHARD))
    tables = []
    for size in range(1, order + 1):
        explode = partial(_explode_ngrams, size, shards, True)
        exploded = map_batches(
            blocks, explode, f"{_EXPLODED_SCHEMA}, counts array<int>"
        )
        counts = exploded.groupBy("shard").applyInArrow(count_shard, schema)
        tables.append(stored(counts, "ngram-counts"))
    return tables, shards, n_words


def _look_up_counts(blocks: DataFrame, model: NgramModel) -> list[DataFrame]:
    """Return one table per order with the model's counts for the n-grams in `blocks`."""
    joined = []
    for size, table in enumerate(model.tables, start=1):
        exploded = map_batches(
            blocks,
            partial(_explode_ngrams, size, model.shards, False),
            _EXPLODED_SCHEMA,
        )
        by_shard = exploded.groupBy("shard").cogroup(table.groupBy("shard"))
        joined.append(
            stored(by_shard.applyInArrow(_join_shard, _JOINED_SCHEMA), "ngram-lookups")
        )
    return joined


def _score_blocks(
    blocks: DataFrame,
    joined: list[DataFrame],
    n_words: int,
    backoff: float,
    leave_out_own: bool,
) -> DataFrame:
    counts_by_size = [
        df.withColumn("size", lit(size)) for size, df in enumerate(joined, start=1)
    ]
    by_block = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, counts_by_size).groupBy("block")
    )
    sum_scores = partial(_sum_scores, len(joined), n_words, backoff, leave_out_own)
    perplexity = F.pow(10.0, -try_divide("log10_score", "n_words"))
    return by_block.applyInArrow(sum_scores, _SUMS_SCHEMA).withColumn(
        "perplexity", perplexity
    )


def _encode_blocks(words_per_block: int, docs: Rows) -> Rows:
    hashed_docs = ((doc_id, hash_words(split_words(text))) for doc_id, text in docs)
    for block in batch_by_size(
        hashed_docs, lambda doc: len(doc[1]) + 1, words_per_block
    ):
        doc_ids, keys = zip(*block)
        words = pa.array(np.concatenate(keys)).dictionary_encode()
        # Group bytes by significance (byte stream split), which compresses much better.
        codes = words.indices.to_numpy().astype("<u4").view(np.uint8).reshape(-1, 4).T
        vocabulary = words.dictionary.to_numpy().astype("<u8")
        yield list(doc_ids), list(map(len, keys)), vocabulary.tobytes(), codes.tobytes()


class _Block:
    """A decoded block with each word's hash (`keys`), `document` index and position (`place`)."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, row: int):
        byte_planes = np.frombuffer(rows["codes"][row].as_py(), np.uint8).reshape(4, -1)
        codes = np.frombuffer(byte_planes.T.tobytes(), "<u4")
        self.keys = np.frombuffer(rows["vocabulary"][row].as_py(), "<u8")[codes]
        self.lengths = rows["lengths"][row].values.to_numpy().astype(np.int64)
        self.document = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.place = (
            np.arange(len(codes))
            - (np.cumsum(self.lengths) - self.lengths)[self.document]
        )

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-word indices and the keys of all n-grams of `size` words."""
        end_indices = np.flatnonzero(self.place >= size - 1)
        return end_indices, hash_shingles(self.keys, size)[end_indices - (size - 1)]

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word `values` by document."""
        return np.bincount(self.document, values, len(self.lengths)).astype(np.float64)


def _explode_ngrams(
    size: int, shards: int, with_counts: bool, batches: Batches
) -> Rows:
    """Yield each block's distinct n-grams, sorted by key and range-partitioned into shards."""
    for batch in batches:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            keys, counts = np.unique(
                _Block(batch, row).ngrams(size)[1], return_counts=True
            )
            shard_ids, starts = np.unique(
                ((keys >> 32) * shards) >> 32, return_index=True
            )
            columns = [keys.view(np.int64)] + [counts.astype(np.int32)] * with_counts
            for shard, *parts in zip(
                shard_ids.tolist(), *(np.split(c, starts[1:]) for c in columns)
            ):
                yield block_id, shard, *parts


def _sum_shard(exploded: pa.Table, min_count: int) -> pa.Table:
    keys, key_indices = np.unique(
        _flatten_to_numpy(exploded["ngrams"]), return_inverse=True
    )
    counts = np.bincount(key_indices, _flatten_to_numpy(exploded["counts"])).astype(
        np.int64
    )
    frequent_indices = np.flatnonzero(counts >= min_count)
    shard = pa.repeat(exploded["shard"][0], len(frequent_indices))
    return pa.table(
        {
            "shard": shard,
            "ngram": keys[frequent_indices],
            "count": counts[frequent_indices],
        }
    )


def _join_shard(exploded: pa.Table, table: pa.Table) -> pa.Table:
    """Left hash join n-grams to counts, preserving order to avoid shuffling the keys back."""
    ngrams = exploded["ngrams"].combine_chunks()
    matches = pc.index_in(ngrams.values, table["ngram"].combine_chunks())
    counts = table["count"].combine_chunks().take(matches).fill_null(0)
    offsets = np.append(0, np.cumsum(ngrams.value_lengths().to_numpy()))
    count_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), counts)
    return exploded.select(["block", "shard"]).append_column("counts", count_lists)


def _sum_scores(
    order: int,
    n_words: int,
    backoff: float,
    leave_out_own: bool,
    rows: pa.Table,
    joined: pa.Table,
) -> pa.Table:
    block = _Block(rows, 0)
    lower_order_counts = _get_counts_by_word(block, 1, joined, leave_out_own)
    is_unknown = lower_order_counts == 0
    corpus_size = n_words - block.lengths[block.document] * leave_out_own
    ratio = np.maximum(lower_order_counts, 1) / (corpus_size + 1)
    context_size = np.zeros(len(lower_order_counts), np.int64)
    for size in range(2, order + 1):
        counts = _get_counts_by_word(block, size, joined, leave_out_own)
        known = np.flatnonzero(counts)
        ratio[known] = counts[known] / np.maximum(
            lower_order_counts[known - 1], counts[known]
        )
        context_size[known], lower_order_counts = size - 1, counts
    backoffs = np.minimum(block.place, order - 1) - context_size
    sums = {
        "doc_id": rows["doc_ids"][0].values,
        "n_words": block.lengths,
        "n_backoffs": block.per_document(backoffs).astype(np.int64),
        "n_unknown": block.per_document(is_unknown).astype(np.int64),
        "log10_score": block.per_document(
            np.log10(ratio) + backoffs * math.log10(backoff)
        ),
    }
    return pa.table(sums)


def _get_counts_by_word(
    block: _Block, size: int, joined: pa.Table, leave_out_own: bool
) -> np.ndarray:
    """Return the model's count for the n-gram of `size` words ending at each word."""
    end_indices, keys = block.ngrams(size)
    _, key_indices = np.unique(keys, return_inverse=True)
    ngram_counts = _flatten_to_numpy(
        joined.filter(pc.equal(joined["size"], size)).sort_by("shard")["counts"]
    )[key_indices]
    if leave_out_own:
        doc_ngram_keys = block.document[end_indices] * len(keys) + key_indices
        _, group_indices, own_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        ngram_counts = np.maximum(ngram_counts - own_counts[group_indices], 0)
    counts = np.zeros(len(block.keys), np.int64)
    counts[end_indices] = ngram_counts
    return counts


def _flatten_to_numpy(arrays: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(arrays).to_numpy()
