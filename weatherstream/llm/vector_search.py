"""The vectors with the largest inner product, found by multi-index hashing.

Every vector gets a binary code and, by a hash of its id, a shard of bounded size; copies of one
vector are thus spread evenly. A task takes one shard and one block of queries, indexes the
substrings of the codes, and retrieves for each query every code within a Hamming radius. These
candidates are ranked by their exact scores, and only a query's best k leave the task.

The radius isn't tuned to a data set. The k-th best score so far limits the angle at which a
better vector can lie, and the radius follows from that angle and the accepted miss probability.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from weatherstream.llm.batches import Batches
from weatherstream.llm.hamming_index import Hasher, MultiIndex, RadiusRule
from weatherstream.llm.sampling import bounded_sample
from weatherstream.llm.storage import stored

QUERIES_PER_BLOCK = 20_000

_SearchResults = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class VectorIndex:
    """`entries` holds `vec_id`, `embedding`, `code` and `shard` for every indexed vector."""

    entries: DataFrame
    hasher: Hasher
    shards: int


def build_index(
    vectors: DataFrame,
    bits: int = 128,
    sample_rows: int = 10_000,
    rows_per_shard: int = 65_536,
) -> VectorIndex:
    """Index every usable row of `vectors`; codes are learned from at most `sample_rows` of them.

    A row takes no part if its `vec_id` is null, or its `embedding` is null, empty, all zero, has
    a null or non-finite component, or isn't of the most common length. Other columns are ignored.
    """
    usable = _filter_valid_vectors(vectors)
    lengths = usable.groupBy(size("embedding").alias("length")).count()
    length, count = lengths.orderBy(desc("count"), "length").first() or (1, 0)
    usable = usable.filter(size("embedding") == length)
    sample = bounded_sample(usable, sample_rows, "vec_id", count).toArrow()
    hasher = Hasher.fit(_embedding_matrix(sample, length), bits)

    def add_codes(batches: Batches) -> Batches:
        for batch in batches:
            codes = hasher.codes(_embedding_matrix(batch, length))
            yield batch.append_column("code", pa.array(map(bytes, codes), pa.binary()))

    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(cores, math.ceil(count / rows_per_shard))
    coded = usable.mapInArrow(add_codes, f"{usable.schema.toDDL()}, code binary")
    entries = stored(
        coded.withColumn("shard", _hash_partition_id(shards)), "vector-index"
    )
    return VectorIndex(entries, hasher, shards)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    miss_probability: float = 0.05,
    substring_bits: int = 8,
) -> DataFrame:
    """The `k` nearest vectors found for each query, or all if there are fewer.

    Returns `query_id`, `rank` from 1, `vec_id` and `score`, the inner product in double
    precision; ties go to the smaller id. A query never finds its own id. Unusable queries, like
    an empty index, give no rows. Rows that share an id count once, with their best score.
    Substrings of 16 bits are faster than those of 8 where neighbours are very close.
    """
    rule = RadiusRule(index.hasher.directions.shape[1], miss_probability)
    return _search_top_k(
        index, queries, k, partial(_probe_shard, index.hasher, rule, substring_bits)
    )


def exact_search(index: VectorIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """What `search` approximates, by scoring every vector. It is meant for measuring recall."""
    return _search_top_k(index, queries, k, _scan_shard)


def recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the neighbours in `exact` that `found` has too; 1 if there are none."""
    compared = exact.join(
        found.withColumn("hit", lit(1)), ["query_id", "vec_id"], "left"
    )
    wanted, hits = compared.agg(F.count("*"), F.count("hit")).first()
    return hits / wanted if wanted else 1.0


class _VectorBatch:
    """The rows of a shard or of a block of queries."""

    def __init__(self, rows: pa.Table, length: int):
        self.rows = rows
        self.ids = rows["vec_id"].to_numpy()
        self.values = _embedding_matrix(rows, length)
        self._repeated_ids = len(self.ids) - len(np.unique(self.ids))

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Inner products that, unlike those of a matrix product, are equal for equal vectors."""
        return np.einsum("ij,j->i", self.values.take(rows, axis=0), query)

    def best(
        self, rows: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The best `k` of the scored rows, in order and with one row per id."""
        enough = k + self._repeated_ids
        if len(rows) > enough:
            close = scores >= np.partition(scores, -enough)[-enough]
            rows, scores = rows[close], scores[close]
        order = np.lexsort((self.ids[rows], -scores))
        if self._repeated_ids:
            order = order[
                np.sort(np.unique(self.ids[rows[order]], return_index=True)[1])
            ]
        return rows[order[:k]], scores[order[:k]]


def _probe_shard(
    hasher: Hasher,
    rule: RadiusRule,
    width: int,
    shard: _VectorBatch,
    queries: _VectorBatch,
    k: int,
) -> _SearchResults:
    codes = np.frombuffer(b"".join(shard.rows["code"].to_pylist()), np.uint8)
    index = MultiIndex(codes.reshape(len(shard.ids), -1), width)
    norms = np.linalg.norm(shard.values, axis=1)
    extreme_norms = np.array([norms.min(), norms.max()])
    for query_id, query, code in zip(
        queries.ids, queries.values, hasher.codes(queries.values)
    ):
        best = np.empty(0, np.int64)
        scores = np.empty(0)
        radius = math.inf
        for rows, distances, covered in index.probe(code):
            rows = rows[(distances <= radius) & (shard.ids[rows] != query_id)]
            scores = np.append(scores, shard.scores(rows, query))
            best, scores = shard.best(np.append(best, rows), scores, k)
            if len(best) == k:
                radius = rule.radius(
                    (scores[-1] / extreme_norms).min() / np.linalg.norm(query)
                )
            if covered >= radius:
                break
        yield best, scores


def _scan_shard(shard: _VectorBatch, queries: _VectorBatch, k: int) -> _SearchResults:
    for query_id, query in zip(queries.ids, queries.values):
        rows = np.flatnonzero(shard.ids != query_id)
        yield shard.best(rows, shard.scores(rows, query), k)


def _search_top_k(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    find: Callable[[_VectorBatch, _VectorBatch, int], _SearchResults],
) -> DataFrame:
    """Let each block of queries meet each shard, and merge what `find` returns there."""
    length = index.hasher.directions.shape[0]
    queries = _filter_valid_vectors(queries).filter(size("embedding") == length)
    blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    asked = queries.withColumn("block", _hash_partition_id(blocks)).withColumn(
        "shard", _explode_partition_ids(index.shards)
    )
    held = index.entries.withColumn("block", _explode_partition_ids(blocks))
    task = col("shard") * blocks + col("block")
    tasks = index.shards * blocks
    held, asked = (
        side.withColumn("task", task).repartitionById(tasks, "task").groupBy("task")
        for side in (held, asked)
    )

    def meet(shard_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard_rows) and len(query_rows):
            shard = _VectorBatch(shard_rows, length)
            block = _VectorBatch(query_rows, length)
            for query_id, (rows, scores) in zip(block.ids, find(shard, block, k)):
                parts.append((np.full(len(rows), query_id), shard.ids[rows], scores))
        return pa.table(
            list(map(np.concatenate, zip(*parts))), ["query_id", "vec_id", "score"]
        )

    found = held.cogroup(asked).applyInArrow(
        meet, "query_id long, vec_id long, score double"
    )
    nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        found.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            row_number().over(nearest_first).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # NaN counts as larger than every number.
    lowest = array_min("embedding")
    highest = array_max("embedding")
    finite = (lowest > -math.inf) & (highest < math.inf)
    not_zero = (lowest < 0) | (highest > 0)
    complete = forall("embedding", isnotnull)
    own_columns = vectors.select(col("vec_id").cast("long"), "embedding")
    return own_columns.filter(col("vec_id").isNotNull() & finite & not_zero & complete)


def _embedding_matrix(rows: pa.Table | pa.RecordBatch, length: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["embedding"]), np.float64).reshape(
        -1, length
    )


def _hash_partition_id(parts: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(parts)).cast("int")


def _explode_partition_ids(parts: int) -> Column:
    return explode(sequence(lit(0), lit(parts - 1)))
